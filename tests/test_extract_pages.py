"""Listing records from pages that are built from known fields."""

import datetime as dt
from html import escape

from rentscope.operators.pages import extract_listings
from rentscope.schemas import LISTING_PAGES

DAY = dt.datetime(2026, 3, 2, 9)

# Fields as the page shows them, and the address and unit details that they stand for.
CASES = [
    ({"raw": "7 Oak Ave #12 Bsmt", "price": "$2,300", "sqft": "500-599", "items": ["Heat", "Heat", "Water & Hydro"]},
     "7 Oak Avenue", "Bsmt, #12"),
    ({"raw": "12 Café Rd (rear) Unit 4", "price": "", "sqft": None, "items": []}, "12 Café Road", "(rear), Unit 4"),
    ({"raw": "90 King St W", "price": "Contact <agent>", "sqft": "700", "items": None}, "90 King Street W", ""),
    ({"raw": None, "price": None, "sqft": None, "items": ["Parking"]}, "", ""),
]


def page(raw, price, sqft, items):
    """A made-up page with a script, unclosed tags and a comment around the fields."""
    parts = ["<html><body><script>var a = '<h1>no</h1>';</script><!-- <h1>no</h1> --><br>"]
    if raw is not None:
        parts.append(f'<div class="addr"><h1> {escape(raw)} </h1></div>')
    if price is not None:
        parts.append(f'<div class="price big"><h1><span>{escape(price)}</span></h1></div>')
    parts.append('<table class="short-details"><tr><td>Beds <small>2</small></td>')
    parts.append("<td>SqFt</td>" if sqft is None else f"<td>SqFt <small>{escape(sqft)}</small></td>")
    parts.append("</table>")
    if items is not None:
        listed = "".join(f"<li>{escape(one)}</li><li> </li>" for one in items)
        parts.append(f'<div><span class="section-title">Included</span><ul>{listed}</ul></div>')
    return "".join(parts)


def test_fields_of_built_pages_come_back(spark):
    rows, want = [], {}
    for number, (fields, address, unit) in enumerate(CASES):
        url = f"https://rentals.example.test/listings/LX-{number}"
        old = {**fields, "price": "$1"}
        rows += [(1, url, DAY, 200, page(**old)), (1, url, DAY + dt.timedelta(hours=1), 201, page(**fields))]
        rows += [(1, url, DAY + dt.timedelta(hours=2), 500, page(**old)), (2, url, DAY, 200, None)]
        items = fields["items"] or []
        want[1, url] = (fields["raw"], address, unit, fields["price"], fields["sqft"], items, len(items))
    got = extract_listings(spark.createDataFrame(rows, LISTING_PAGES))
    columns = ["raw_address", "address", "unit_details", "price_text", "sqft_text", "included", "included_count"]
    assert {(row.run_id, row.url): tuple(row[name] for name in columns) for row in got.collect()} == want
