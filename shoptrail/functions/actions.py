"""Constants and column expressions for the action log format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value in the raw log's click columns for non-click rows.
NO_ID = -1

CLICK = "click"
ORDER = "order"
PAY = "pay"
SEARCH = "search"
OTHER = "other"

# SQL predicates that classify raw rows by action kind, in order of precedence.
KIND_PREDICATES = {
    CLICK: f"click_category_id != {NO_ID}",
    ORDER: "order_category_ids IS NOT NULL",
    PAY: "pay_category_ids IS NOT NULL",
    SEARCH: "search_keyword IS NOT NULL",
}


def action_kind() -> Column:
    """Classify a raw row by action kind, using the first matching predicate."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{kind}'" for kind, predicate in KIND_PREDICATES.items()
    )
    return F.expr(f"CASE {cases} ELSE '{OTHER}' END")


def sales_kind() -> Column:
    """Classify a typed row as a click, order or payment, else null. Unlike ``kind``, this avoids reading keywords."""
    return F.expr(f"""CASE WHEN click_category_id IS NOT NULL THEN '{CLICK}'
                 WHEN order_category_ids IS NOT NULL THEN '{ORDER}'
                 WHEN pay_category_ids IS NOT NULL THEN '{PAY}'
            END""")


def is_kind(kind: str) -> Column:
    return F.expr(f"kind = '{kind}'")


def kind_counts(*kinds: str) -> list[Column]:
    """Return one count aggregate per action kind, aliased as ``<kind>_count``."""
    return [F.expr(f"count_if(kind = '{kind}') AS {kind}_count") for kind in kinds]


def clicked_id(raw_id: str) -> Column:
    return F.expr(f"nullif({raw_id}, {NO_ID})")


def split_ids(id_list: str) -> Column:
    """Split a comma-separated list and drop empty elements, preserving whitespace, order and duplicates."""
    return F.expr(f"array_remove(split({id_list}, ','), '')")


def attributed_ids(entity: str) -> Column:
    """Return the ids a typed action is attributed to, as strings. ``entity`` is ``category`` or ``product``."""
    return F.expr(
        f"""CASE WHEN kind = '{CLICK}' AND click_{entity}_id IS NOT NULL THEN array(string(click_{entity}_id))
                 WHEN kind = '{ORDER}' THEN order_{entity}_ids
                 WHEN kind = '{PAY}' THEN pay_{entity}_ids
            END"""
    )


def normalize_search_term(keyword: str) -> Column:
    """Lowercase a keyword, collapse consecutive whitespace to a single space and trim it."""
    return F.expr(
        rf"trim(regexp_replace(lower({keyword}), r'\p{{IsWhite_Space}}+', ' '))"
    )
