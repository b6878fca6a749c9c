"""Domain vocabularies used as defaults throughout the package.

Every value here is matched exactly (case, spaces and punctuation count).  The
recodes, footprint radii, band names and classifier rules are plain data so a
caller can pass a different vocabulary to any operator that uses one.
"""

from __future__ import annotations

# Physiographic class codes of inventory conditions and the moisture score
# each one carries: 10 dry, 20 intermediate, 30 wet.  Other codes are unscored.
PHYSIOGRAPHIC_MOISTURE_SCORE: dict[int, int] = {
    11: 10, 12: 10, 13: 10, 19: 10,
    21: 20, 22: 20, 23: 20, 24: 20, 25: 20, 29: 20,
    31: 30, 32: 30, 33: 30, 34: 30, 35: 30, 39: 30,
}

# Inventory topographic position codes and the slope shape each stands for.
TOPOGRAPHIC_POSITION_SHAPE: dict[int, str] = {
    1: "flat", 2: "convex", 3: "convex", 4: "no rounding",
    5: "concave", 6: "concave", 7: "flat", 8: "flat", 9: "flat",
}

# Survey macrotopography labels and the slope shape each stands for.
MACROTOPOGRAPHY_SHAPE: dict[str, str] = {
    "alluvial cone": "concave",
    "alluvial fan": "concave",
    "cirque": "concave",
    "concave": "concave",
    "depression": "concave",
    "draw": "concave",
    "floodplain basin": "concave",
    "non-patterned drained thaw lake basin": "concave",
    "saddle": "concave",
    "slope concave": "concave",
    "alluvial flat": "flat",
    "beach plain": "flat",
    "beach terrace": "flat",
    "bench": "flat",
    "floodplain abandoned": "flat",
    "floodplain terrace": "flat",
    "hummocks": "flat",
    "plane": "flat",
    "polygonal": "flat",
    "polygons flat-center": "flat",
    "polygons high-center": "flat",
    "polygons low-center": "flat",
    "polygons low-center coalescent": "flat",
    "polygons mixed": "flat",
    "terrace": "flat",
    "tidal flat": "flat",
    "tussocks": "flat",
    "colluvial apron": "convex",
    "convex": "convex",
    "dunes": "convex",
    "esker": "convex",
    "gelifluction lobes": "convex",
    "ice-cored mounds": "convex",
    "mounds": "convex",
    "mounds caused by trees": "convex",
    "mounds caused by wildlife": "convex",
    "peat mounds": "convex",
    "pingo": "convex",
    "slope convex": "convex",
    "solifluction lobes": "convex",
    "slope planar": "no rounding",
}

# Survey soil moisture regimes and the simplified moisture class of each.
MOISTURE_REGIME_CLASS: dict[str, str] = {
    "aquatic": "aquatic",
    "brackish": "aquatic",
    "hydric-aquatic": "aquatic",
    "marine": "aquatic",
    "hydric": "hydric",
    "hygric": "hydric",
    "hygric-hydric": "hydric",
    "mesic": "mesic",
    "mesic-hygric": "mesic",
    "xeric-mesic": "mesic",
    "xeric": "xeric",
}

# Plot size labels (the multiplication sign is U+00D7) and the footprint
# radius in metres used to sample each plot.  Any other label has radius 0.
FOOTPRINT_RADIUS_M: dict[str, int] = {
    "5×5": 2,
    "6×6": 3,
    "5 radius": 4,
    "8×10": 4,
    "8×12": 4,
    "8×8": 4,
    "10×10": 5,
    "10×12": 5,
    "12×12": 6,
    "15×15": 7,
    "15×18": 7,
    "8 radius": 7,
    "18×18": 9,
    "10 radius": 9,
    "20×20": 10,
    "20×100": 10,
    "25×100": 12,
    "15 radius": 14,
    "30×30": 15,
    "20 radius": 19,
    "23 radius": 22,
    "50×50": 25,
    "30 radius": 29,
    "34.7 radius": 34,
    "804 radius": 804,
}

# Sentinel written where an observed value is missing.
MISSING = -999
MISSING_TEXT = "-999"

# Site-code prefix of inventory plots and the project of inventory sites.
INVENTORY_SITE_PREFIX = "FIAINT_"
INVENTORY_PROJECT = "INVT"

# The 65 raster bands in output order: 10 terrain, 2 radar, 16 optical bands
# for each of three summer periods, 4 climate and the fire year.
TERRAIN_BANDS = ["aspect", "wetness", "elevation", "slope", "roughness",
                 "exposure", "area", "relief", "position", "radiation"]
RADAR_BANDS = ["vh", "vv"]
OPTICAL_BANDS = ["shortIR1", "shortIR2", "blue", "green", "red", "redge1",
                 "redge2", "redge3", "nearIR", "redge4", "evi2", "nbr",
                 "ndmi", "ndsi", "ndvi", "ndwi"]
OPTICAL_PERIODS = ["06", "07", "08"]
CLIMATE_BANDS = ["lstWarmth", "precip", "summerWarmth", "januaryMin"]
FIRE_BAND = "fireYear"

MEAN_BANDS: list[str] = (
    TERRAIN_BANDS
    + RADAR_BANDS
    + [f"{band}_{period}" for period in OPTICAL_PERIODS for band in OPTICAL_BANDS]
    + CLIMATE_BANDS
)
ALL_BANDS: list[str] = MEAN_BANDS + [FIRE_BAND]

# Layer-name tokens of each band as they appear in raster file names
# (<token>_AKALB_Grid_<tile>), grouped by the folder theme they live in.
TERRAIN_LAYER_TOKENS: dict[str, str] = {
    "aspect": "Aspect_Composite_10m_Beringia",
    "wetness": "CompoundTopographic_Composite_10m_Beringia",
    "elevation": "Elevation_Composite_10m_Beringia",
    "slope": "MeanSlope_Composite_10m_Beringia",
    "roughness": "Roughness_Composite_10m_Beringia",
    "exposure": "SiteExposure_Composite_10m_Beringia",
    "area": "SurfaceArea_Composite_10m_Beringia",
    "relief": "SurfaceRelief_Composite_10m_Beringia",
    "position": "TopographicPosition_Composite_10m_Beringia",
    "radiation": "TopographicRadiation_Composite_10m_Beringia",
}
RADAR_LAYER_TOKENS: dict[str, str] = {"vh": "Sent1_vh", "vv": "Sent1_vv"}
OPTICAL_LAYER_TOKENS: dict[str, str] = {
    "shortIR1": "11_shortInfrared1",
    "shortIR2": "12_shortInfrared2",
    "blue": "2_blue",
    "green": "3_green",
    "red": "4_red",
    "redge1": "5_redEdge1",
    "redge2": "6_redEdge2",
    "redge3": "7_redEdge3",
    "nearIR": "8_nearInfrared",
    "redge4": "8a_redEdge4",
    "evi2": "evi2",
    "nbr": "nbr",
    "ndmi": "ndmi",
    "ndsi": "ndsi",
    "ndvi": "ndvi",
    "ndwi": "ndwi",
}
# Period folder tokens; the last also appears with a hyphen in file names.
OPTICAL_PERIOD_TOKENS: dict[str, str] = {"06": "06", "07": "07", "08.09": "08", "08-09": "08"}
CLIMATE_LAYER_TOKENS: dict[str, str] = {
    "lstWarmth": "MODIS_LST_WarmthIndex",
    "precip": "Precipitation_MeanAnnual",
    "summerWarmth": "SummerWarmth_MeanAnnual",
    "januaryMin": "January_MinimumTemperature",
}
FIRE_LAYER_TOKENS: dict[str, str] = {"fireYear": "FireHistory"}
LAYER_SUFFIX = "_AKALB_Grid_"

# Folder themes that hold band images, one sub-folder Grid_<tile> per tile.
RASTER_THEMES = ["topography", "sentinel1", "sentinel2", "modis",
                 "temperature", "precipitation", "fire"]


def layer_band_names() -> dict[str, str]:
    """Layer token (without the tile suffix) to short band name, for all 65 bands."""
    names: dict[str, str] = {}
    for band, token in TERRAIN_LAYER_TOKENS.items():
        names[token] = band
    for band, token in RADAR_LAYER_TOKENS.items():
        names[token] = band
    for period_token, period in OPTICAL_PERIOD_TOKENS.items():
        for band, token in OPTICAL_LAYER_TOKENS.items():
            names[f"Sent2_{period_token}_{token}"] = f"{band}_{period}"
    for band, token in CLIMATE_LAYER_TOKENS.items():
        names[token] = band
    for band, token in FIRE_LAYER_TOKENS.items():
        names[token] = band
    return names


# Functional-group classifier for lichens and bryophytes: 16 ordered rules.
# A rule matches when the taxon's family, genus or accepted name is in its
# lists; when several rules match, the later rule wins.  Spellings are kept
# exactly as the taxonomy uses them (one family is deliberately spelled
# "Thelenellacaea" as well as "Thelenellaceae").
FUNCTIONAL_GROUP_RULES: list[dict] = [
    {
        "group": "Lichenicolous Fungi",
        "family": ["Abrothallaceae", "Adelococcaceae", "Agyriaceae", "Athropyreniaceae",
                   "Bionectriaceae", "Carcinomycetaceae", "Clavariaceae", "Cordieritidaceae",
                   "Decampiaceae", "Didymellaceae", "Helicogoniaceae", "Hyaloscyphaceae",
                   "Lichenoconiaceae", "Lichenotheliaceae", "Microthyriaceae",
                   "Mycosphaerellaceae", "Mytilinidiaceae", "Nectriaceae", "Nitschkiaceae",
                   "Polycoccaceae", "Pseudoperisporiaceae", "Sphinctrinaceae",
                   "Spirographaceae", "Xanthopyreniaceae"],
        "genus": ["Arthophacopsis", "Bachmanniomyces", "Endococcus", "Epicladonia",
                  "Illosporium", "Intralichen", "Lichenopuccinia", "Lichenosticta",
                  "Monodyctis", "Phaeosporobolus", "Piccolia", "Refractohilum",
                  "Rhymbocarpus", "Roselliniella", "Sclerococcum", "Scutula"],
        "name": [],
    },
    {
        "group": "Crustose Lichen",
        "family": ["Acarosporaceae", "Arctomiaceae", "Arthoniaceae", "Arthopyreniaceae",
                   "Arthrorhaphidaceae", "Baeomycetaceae", "Biatorellaceae", "Brigantiaceae",
                   "Caliciaceae", "Carbonicolaceae", "Catillariaceae", "Coccotremataceae",
                   "Coenogoniaceae", "Cystocoleaceae", "Dactylosporaceae", "Elixiaceae",
                   "Epigloeaceae", "Fuscideaceae", "Gomphillaceae", "Graphidaceae",
                   "Gyalectaceae", "Haematommataceae", "Harpidiaceae", "Helocarpaceae",
                   "Hymeneliaceae", "Koerberiaceae", "Lecanoraceae", "Lecideaceae",
                   "Leprocaulaceae", "Lichinaceae", "Lopadiaceae", "Megasporaceae",
                   "Microascaceae", "Microcaliciaceae", "Ochrolechiaceae", "Opegraphaceae",
                   "Ophioparmaceae", "Pertusariaceae", "Phlyctidaceae", "Pilocarpaceae",
                   "Placynthiaceae", "Porinaceae", "Protothelenellaceae", "Psilolechiaceae",
                   "Psoraceae", "Pycnoraceae", "Ramalinaceae", "Rhizocarpaceae",
                   "Roccellaceae", "Ropalosporaceae", "Sagiolechiaceae", "Schaereriaceae",
                   "Scoliciosporaceae", "Sporastatiaceae", "Squamarinaceae", "Stictidaceae",
                   "Strangosporaceae", "Tephromelataceae", "Thelenellacaea", "Thelenellaceae",
                   "Thelocarpaceae", "Thrombiaceae", "Trapeliaceae", "Umbilicariaceae",
                   "Vahliellaceae", "Variolariaceae", "Verrucariaceae", "Xylographaceae"],
        "genus": ["Aspilidea", "Botryolepraria", "Cercidospora", "Corticifraga",
                  "Myochroidea", "Puttea"],
        "name": [],
    },
    {
        "group": "N-fixing Foliose Lichen",
        "family": ["Lobariaceae", "Nephromataceae", "Pannariaceae", "Peltigeraceae"],
        "genus": ["Dermatocarpon"],
        "name": [],
    },
    {
        "group": "Foliose Lichen",
        "family": ["Coccocarpiaceae", "Collemataceae", "Massalongiaceae", "Pannariaceae",
                   "Parmeliaceae", "Physciaceae"],
        "genus": ["Polyblastidium"],
        "name": [],
    },
    {
        "group": "N-fixing Fruticose Lichen",
        "family": ["Stereocaulaceae"],
        "genus": [],
        "name": [],
    },
    {
        "group": "Fruticose Lichen",
        "family": ["Cladoniaceae", "Icmadophilaceae", "Tremellaceae"],
        "genus": ["Bunodophoron"],
        "name": [],
    },
    {
        "group": "Other Lichen",
        "family": ["Coniocybaceae", "Hygrophoraceae", "Malmideaceae", "Mycocaliciaceae",
                   "Naetrocymbaceae"],
        "genus": [],
        "name": [],
    },
    {
        "group": "Orange Lichen",
        "family": ["Candelariaceae", "Chrysotrichaceae", "Teloschistaceae"],
        "genus": ["Ramboldia", "Rusavkia", "Xanthomendoza"],
        "name": [],
    },
    {
        "group": "Forage Lichen",
        "family": [],
        "genus": ["Alectoria", "Bryocaulon", "Bryoria", "Cetraria", "Flavocetraria",
                  "Masonhalea", "Sphaerophorus", "Thamnolia"],
        "name": ["Cladonia arbuscula", "Cladonia arbuscula ssp. arbuscula",
                 "Cladonia arbuscula ssp. mitis", "Cladonia ciliata", "Cladonia portentosa",
                 "Cladonia portentosa ssp. pacifica", "Cladonia rangiferina",
                 "Cladonia stellaris", "Cladonia stygia"],
    },
    {
        "group": "N-fixing Feathermoss",
        "family": ["Hylocomiaceae"],
        "genus": [],
        "name": [],
    },
    {
        "group": "Feathermoss",
        "family": ["Brachytheciaceae", "Climaciaceae", "Helodiaceae", "Hypnaceae",
                   "Hypopterygiaceae", "Lembophyllaceae", "Leskeaceae", "Leucodontaceae",
                   "Neckeraceae", "Rhytidiaceae", "Thuidiaceae"],
        "genus": [],
        "name": [],
    },
    {
        "group": "Sphagnum",
        "family": ["Sphagnaceae"],
        "genus": [],
        "name": [],
    },
    {
        "group": "Turf Moss",
        "family": ["Bartramiaceae", "Bruchiaceae", "Bryaceae", "Bryoxiphiaceae",
                   "Buxbaumiaceae", "Catoscopiaceae", "Dicranaceae", "Ditrichaceae",
                   "Encalyptaceae", "Entodontaceae", "Fissidentaceae", "Flexitrichaceae",
                   "Funariaceae", "Grimmiaceae", "Hedwigiaceae", "Leucobryaceae", "Mniaceae",
                   "Myriniaceae", "Orthotrichaceae", "Polytrichaceae", "Pottiaceae",
                   "Ptychomitriaceae", "Pylaisiaceae", "Rhabdoweisiaceae", "Saelaniaceae",
                   "Scouleriaceae", "Seligeriaceae", "Tetraphidaceae", "Timmiaceae"],
        "genus": [],
        "name": [],
    },
    {
        "group": "Other Moss",
        "family": ["Amblystegiaceae", "Andreaeaceae", "Andreaeobryaceae", "Aulacomniaceae",
                   "Calliergonaceae", "Fontinalaceae", "Hookeriaceae", "Meesiaceae", "Mniaceae",
                   "Oedipodiaceae", "Plagiotheciaceae", "Pterigynandraceae", "Schistostegaceae",
                   "Splachnaceae", "Takakiaceae"],
        "genus": [],
        "name": [],
    },
    {
        "group": "Thalloid Liverwort",
        "family": ["Aneuraceae", "Aytoniaceae", "Blasiaceae", "Calyculariaceae", "Cleveaceae",
                   "Conocephalaceae", "Fossombroniaceae", "Marchantiaceae", "Metzgeriaceae",
                   "Moerckiaceae", "Pelliaceae", "Pylaisiadelphaceae", "Ricciaceae"],
        "genus": [],
        "name": [],
    },
    {
        "group": "Liverwort",
        "family": ["Acroboldaceae", "Adelanthaceae", "Anastrophyllaceae", "Antheliaceae",
                   "Arnelliaceae", "Blepharostomataceae", "Calypogeiaceae", "Cephaloziaceae",
                   "Cephaloziellaceae", "Endogemmataceae", "Frullaniaceae", "Geocalycaceae",
                   "Gymnomitriaceae", "Gyrothyraceae", "Haplomitriaceae", "Herbertaceae",
                   "Jungermanniaceae", "Lejeuneaceae", "Lepidoziaceae", "Lophocoleaceae",
                   "Myliaceae", "Plagiochilaceae", "Pleuroziaceae", "Porellaceae",
                   "Ptilidiaceae", "Radulaceae", "Scapaniaceae", "Solenostomataceae",
                   "Treubiaceae"],
        "genus": [],
        "name": [],
    },
]
DEFAULT_FUNCTIONAL_GROUP = "Other"

# Taxonomy categories kept by the classifier: 6 lichens, 7 mosses,
# 10 liverworts; level 6 is genus rank and is left out.
NONVASCULAR_CATEGORIES = [6, 7, 10]
GENUS_LEVEL = 6
