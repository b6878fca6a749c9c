-- Recorded elevation of each inventory visit in metres.
SELECT plot, year, elevation_fuzzed * 0.3048 AS elevation_m FROM inventory_plot
