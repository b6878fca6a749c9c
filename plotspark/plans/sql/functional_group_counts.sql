-- Classified taxa and distinct families per functional group.
WITH groups AS (
WITH resolved AS (
  SELECT t.name_accepted, h.genus_accepted, h.family
  FROM taxon t JOIN taxon_hierarchy h ON h.hierarchy_id = t.hierarchy_id
  WHERE h.category_id IN (6, 7, 10) AND t.level_id IS NOT NULL AND t.level_id <> 6),
tested AS (
  SELECT name_accepted, genus_accepted, family,
    (family IN ('Abrothallaceae', 'Adelococcaceae', 'Agyriaceae', 'Athropyreniaceae', 'Bionectriaceae', 'Carcinomycetaceae', 'Clavariaceae', 'Cordieritidaceae', 'Decampiaceae', 'Didymellaceae', 'Helicogoniaceae', 'Hyaloscyphaceae', 'Lichenoconiaceae', 'Lichenotheliaceae', 'Microthyriaceae', 'Mycosphaerellaceae', 'Mytilinidiaceae', 'Nectriaceae', 'Nitschkiaceae', 'Polycoccaceae', 'Pseudoperisporiaceae', 'Sphinctrinaceae', 'Spirographaceae', 'Xanthopyreniaceae') OR genus_accepted IN ('Arthophacopsis', 'Bachmanniomyces', 'Endococcus', 'Epicladonia', 'Illosporium', 'Intralichen', 'Lichenopuccinia', 'Lichenosticta', 'Monodyctis', 'Phaeosporobolus', 'Piccolia', 'Refractohilum', 'Rhymbocarpus', 'Roselliniella', 'Sclerococcum', 'Scutula')) AS r1,
    (family IN ('Acarosporaceae', 'Arctomiaceae', 'Arthoniaceae', 'Arthopyreniaceae', 'Arthrorhaphidaceae', 'Baeomycetaceae', 'Biatorellaceae', 'Brigantiaceae', 'Caliciaceae', 'Carbonicolaceae', 'Catillariaceae', 'Coccotremataceae', 'Coenogoniaceae', 'Cystocoleaceae', 'Dactylosporaceae', 'Elixiaceae', 'Epigloeaceae', 'Fuscideaceae', 'Gomphillaceae', 'Graphidaceae', 'Gyalectaceae', 'Haematommataceae', 'Harpidiaceae', 'Helocarpaceae', 'Hymeneliaceae', 'Koerberiaceae', 'Lecanoraceae', 'Lecideaceae', 'Leprocaulaceae', 'Lichinaceae', 'Lopadiaceae', 'Megasporaceae', 'Microascaceae', 'Microcaliciaceae', 'Ochrolechiaceae', 'Opegraphaceae', 'Ophioparmaceae', 'Pertusariaceae', 'Phlyctidaceae', 'Pilocarpaceae', 'Placynthiaceae', 'Porinaceae', 'Protothelenellaceae', 'Psilolechiaceae', 'Psoraceae', 'Pycnoraceae', 'Ramalinaceae', 'Rhizocarpaceae', 'Roccellaceae', 'Ropalosporaceae', 'Sagiolechiaceae', 'Schaereriaceae', 'Scoliciosporaceae', 'Sporastatiaceae', 'Squamarinaceae', 'Stictidaceae', 'Strangosporaceae', 'Tephromelataceae', 'Thelenellacaea', 'Thelenellaceae', 'Thelocarpaceae', 'Thrombiaceae', 'Trapeliaceae', 'Umbilicariaceae', 'Vahliellaceae', 'Variolariaceae', 'Verrucariaceae', 'Xylographaceae') OR genus_accepted IN ('Aspilidea', 'Botryolepraria', 'Cercidospora', 'Corticifraga', 'Myochroidea', 'Puttea')) AS r2,
    (family IN ('Lobariaceae', 'Nephromataceae', 'Pannariaceae', 'Peltigeraceae') OR genus_accepted IN ('Dermatocarpon')) AS r3,
    (family IN ('Coccocarpiaceae', 'Collemataceae', 'Massalongiaceae', 'Pannariaceae', 'Parmeliaceae', 'Physciaceae') OR genus_accepted IN ('Polyblastidium')) AS r4,
    (family IN ('Stereocaulaceae')) AS r5,
    (family IN ('Cladoniaceae', 'Icmadophilaceae', 'Tremellaceae') OR genus_accepted IN ('Bunodophoron')) AS r6,
    (family IN ('Coniocybaceae', 'Hygrophoraceae', 'Malmideaceae', 'Mycocaliciaceae', 'Naetrocymbaceae')) AS r7,
    (family IN ('Candelariaceae', 'Chrysotrichaceae', 'Teloschistaceae') OR genus_accepted IN ('Ramboldia', 'Rusavkia', 'Xanthomendoza')) AS r8,
    (genus_accepted IN ('Alectoria', 'Bryocaulon', 'Bryoria', 'Cetraria', 'Flavocetraria', 'Masonhalea', 'Sphaerophorus', 'Thamnolia') OR name_accepted IN ('Cladonia arbuscula', 'Cladonia arbuscula ssp. arbuscula', 'Cladonia arbuscula ssp. mitis', 'Cladonia ciliata', 'Cladonia portentosa', 'Cladonia portentosa ssp. pacifica', 'Cladonia rangiferina', 'Cladonia stellaris', 'Cladonia stygia')) AS r9,
    (family IN ('Hylocomiaceae')) AS r10,
    (family IN ('Brachytheciaceae', 'Climaciaceae', 'Helodiaceae', 'Hypnaceae', 'Hypopterygiaceae', 'Lembophyllaceae', 'Leskeaceae', 'Leucodontaceae', 'Neckeraceae', 'Rhytidiaceae', 'Thuidiaceae')) AS r11,
    (family IN ('Sphagnaceae')) AS r12,
    (family IN ('Bartramiaceae', 'Bruchiaceae', 'Bryaceae', 'Bryoxiphiaceae', 'Buxbaumiaceae', 'Catoscopiaceae', 'Dicranaceae', 'Ditrichaceae', 'Encalyptaceae', 'Entodontaceae', 'Fissidentaceae', 'Flexitrichaceae', 'Funariaceae', 'Grimmiaceae', 'Hedwigiaceae', 'Leucobryaceae', 'Mniaceae', 'Myriniaceae', 'Orthotrichaceae', 'Polytrichaceae', 'Pottiaceae', 'Ptychomitriaceae', 'Pylaisiaceae', 'Rhabdoweisiaceae', 'Saelaniaceae', 'Scouleriaceae', 'Seligeriaceae', 'Tetraphidaceae', 'Timmiaceae')) AS r13,
    (family IN ('Amblystegiaceae', 'Andreaeaceae', 'Andreaeobryaceae', 'Aulacomniaceae', 'Calliergonaceae', 'Fontinalaceae', 'Hookeriaceae', 'Meesiaceae', 'Mniaceae', 'Oedipodiaceae', 'Plagiotheciaceae', 'Pterigynandraceae', 'Schistostegaceae', 'Splachnaceae', 'Takakiaceae')) AS r14,
    (family IN ('Aneuraceae', 'Aytoniaceae', 'Blasiaceae', 'Calyculariaceae', 'Cleveaceae', 'Conocephalaceae', 'Fossombroniaceae', 'Marchantiaceae', 'Metzgeriaceae', 'Moerckiaceae', 'Pelliaceae', 'Pylaisiadelphaceae', 'Ricciaceae')) AS r15,
    (family IN ('Acroboldaceae', 'Adelanthaceae', 'Anastrophyllaceae', 'Antheliaceae', 'Arnelliaceae', 'Blepharostomataceae', 'Calypogeiaceae', 'Cephaloziaceae', 'Cephaloziellaceae', 'Endogemmataceae', 'Frullaniaceae', 'Geocalycaceae', 'Gymnomitriaceae', 'Gyrothyraceae', 'Haplomitriaceae', 'Herbertaceae', 'Jungermanniaceae', 'Lejeuneaceae', 'Lepidoziaceae', 'Lophocoleaceae', 'Myliaceae', 'Plagiochilaceae', 'Pleuroziaceae', 'Porellaceae', 'Ptilidiaceae', 'Radulaceae', 'Scapaniaceae', 'Solenostomataceae', 'Treubiaceae')) AS r16,
    TRUE AS done
  FROM resolved)
SELECT name_accepted, genus_accepted, family,
  CASE
       WHEN r16 THEN 'Liverwort' WHEN r16 IS NULL THEN NULL
       WHEN r15 THEN 'Thalloid Liverwort' WHEN r15 IS NULL THEN NULL
       WHEN r14 THEN 'Other Moss' WHEN r14 IS NULL THEN NULL
       WHEN r13 THEN 'Turf Moss' WHEN r13 IS NULL THEN NULL
       WHEN r12 THEN 'Sphagnum' WHEN r12 IS NULL THEN NULL
       WHEN r11 THEN 'Feathermoss' WHEN r11 IS NULL THEN NULL
       WHEN r10 THEN 'N-fixing Feathermoss' WHEN r10 IS NULL THEN NULL
       WHEN r9 THEN 'Forage Lichen' WHEN r9 IS NULL THEN NULL
       WHEN r8 THEN 'Orange Lichen' WHEN r8 IS NULL THEN NULL
       WHEN r7 THEN 'Other Lichen' WHEN r7 IS NULL THEN NULL
       WHEN r6 THEN 'Fruticose Lichen' WHEN r6 IS NULL THEN NULL
       WHEN r5 THEN 'N-fixing Fruticose Lichen' WHEN r5 IS NULL THEN NULL
       WHEN r4 THEN 'Foliose Lichen' WHEN r4 IS NULL THEN NULL
       WHEN r3 THEN 'N-fixing Foliose Lichen' WHEN r3 IS NULL THEN NULL
       WHEN r2 THEN 'Crustose Lichen' WHEN r2 IS NULL THEN NULL
       WHEN r1 THEN 'Lichenicolous Fungi' WHEN r1 IS NULL THEN NULL
       ELSE 'Other' END AS functional_group
FROM tested
)
SELECT functional_group, count(*) AS n_taxa, count(DISTINCT family) AS n_families
FROM groups GROUP BY functional_group
