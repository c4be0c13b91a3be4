"""Text expressions: variant labels, product ids in links, asset paths, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor price-map variant codes and the labels the vendor uses for them.
VARIANT_LABELS = {
    "normal": "Normal",
    "holofoil": "Holofoil",
    "reverseHolofoil": "Reverse Holofoil",
    "1stEdition": "1st Edition",
    "unlimited": "Unlimited",
    "1stEditionHolofoil": "1st Edition Holofoil",
    "unlimitedHolofoil": "Unlimited Holofoil",
}


def other_spelling(variant: Column) -> Column:
    """The label of a variant code or the code of a label; NULL for other texts."""
    pairs = []
    for code, label in VARIANT_LABELS.items():
        pairs += [F.lit(code), F.lit(label), F.lit(label), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), variant)


def variant_label(code: Column) -> Column:
    """The vendor label of a variant code; unknown codes pass through unchanged."""
    pairs = []
    for key, label in VARIANT_LABELS.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)


def product_id_in(url: Column) -> Column:
    """The digits after ``/product/`` in a link, as a BIGINT; NULL when there are none."""
    digits = F.regexp_extract(url, r"/product/(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def redirect_product_id(location: Column, body_url: Column) -> Column:
    """Product id of a redirect: from its target, or from the body URL without a target."""
    return product_id_in(F.coalesce(location, body_url))


def webp_path(path: Column) -> Column:
    """Swap a final ``.png`` for ``.webp``; append ``.webp`` to anything else."""
    return F.when(path.endswith(".png"), F.regexp_replace(path, r"\.png$", ".webp")) \
        .otherwise(F.concat(path, F.lit(".webp")))


def item_key(item: Column, variant: Column) -> Column:
    """``item-variant`` with NULL parts read as empty text."""
    return F.concat(F.coalesce(item, F.lit("")), F.lit("-"), F.coalesce(variant, F.lit("")))


def set_of_card(cardid: Column) -> Column:
    """The set code of a card id: the text before its first ``-``."""
    return F.substring_index(cardid, "-", 1)
