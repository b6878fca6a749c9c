-- Calendar date and day of year of each inventory visit; impossible dates are NULL.
SELECT plot, year, visit_date, CAST(dayofyear(visit_date) AS INTEGER) AS day
FROM (
  SELECT plot, year,
         CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 AND day IS NOT NULL THEN
              CASE WHEN day BETWEEN 1 AND day(last_day(make_date(year, month, 1)))
                   THEN make_date(year, month, day) END
         END AS visit_date
  FROM inventory_plot)
