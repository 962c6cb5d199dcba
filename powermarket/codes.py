"""Reference codes for the price and generation feeds."""

PRICES = "prices"
GENERATION = "generation"
FEEDS = (PRICES, GENERATION)

# Fetch outcomes.
OK = "ok"
NO_DATA = "no_data"
FAILED = "failed"
OUTCOMES = (OK, NO_DATA, FAILED)

# Minutes between points, keyed by the period's ISO 8601 resolution. Other resolutions are skipped.
RESOLUTION_MINUTES = {"PT15M": 15, "PT30M": 30, "PT60M": 60, "P1D": 1440}

# The data provider's production types by code, used when no production_types table is supplied.
PRODUCTION_TYPE_NAMES = {
    "B01": "Biomass",
    "B02": "Fossil Brown coal/Lignite",
    "B03": "Fossil Coal-derived gas",
    "B04": "Fossil Gas",
    "B05": "Fossil Hard coal",
    "B06": "Fossil Oil",
    "B07": "Fossil Oil shale",
    "B08": "Fossil Peat",
    "B09": "Geothermal",
    "B10": "Hydro Pumped Storage",
    "B11": "Hydro Run-of-river and poundage",
    "B12": "Hydro Water Reservoir",
    "B13": "Marine",
    "B14": "Nuclear",
    "B15": "Other renewable",
    "B16": "Solar",
    "B17": "Waste",
    "B18": "Wind Offshore",
    "B19": "Wind Onshore",
    "B20": "Other",
}

# Default renewable production types. Includes biomass and pumped storage; excludes waste.
RENEWABLE_TYPES = ("B01", "B09", "B10", "B11", "B12", "B13", "B15", "B16", "B18", "B19")

# Country display names. Unlisted countries fall back to their code.
COUNTRY_NAMES = {"NL": "Netherlands", "BE": "Belgium", "CH": "Switzerland"}
