"""Default parameters of the crawl: site, search, destination and wording.

Every job takes these as arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as _dt

# The rental site the stored pages come from, and the path fragment that marks
# a listing link on its search result pages (case-sensitive).
BASE_URL = "https://rentals.example.test"
LISTING_MARKER = "/listings/LX-"

# CSS selectors of the detail-page fields.
ADDRESS_SELECTOR = ".addr h1"
PRICE_SELECTOR = ".price h1 span"
SQFT_LABEL = "SqFt"
INCLUDED_TITLE = "INCLUDED"

# The one trip destination and the departure time of day used for every plan.
DESTINATION = (43.648731, -79.380612)
DEPARTURE_TIME = _dt.time(8, 30)

# The planner is asked for this many itineraries; extra ones are ignored.
ITINERARY_CAP = 10

# Leg modes that are not public transit.
NON_TRANSIT_MODES = ("WALK", "BICYCLE", "CAR")

# Status text given to a listing when it moves from Live to Lost.
LOST_STATUS = "No longer found in current search"


# The saved rental search: coordinate box, price range and attribute values.
SEARCH_FILTER = {
    "lat_min": 43.509984771114674,
    "lat_max": 44.3211647695919,
    "lon_min": -80.16184227185687,
    "lon_max": -77.96457664685687,
    "price_min": 1750,
    "price_max": 2500,
    "classes": ("FREE", "CONDO"),
    "bedrooms": (2, 3, 4),
    "bathrooms": (2, 3),
    "availability": "A",
    "sale_or_rent": "RENT",
    "area": "Toronto",
    "laundry_access": "Ensuite",
}

# Results per search page when the site serves the saved search.
SEARCH_PAGE_SIZE = 100
