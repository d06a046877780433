"""Likely double entries in the catalog: products whose names are equal or one typing slip apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_product_names(products: DataFrame) -> DataFrame:
    """name, other_name, products, other_products for each pair of similar names.

    Names are compared in lower case with single blanks. A slip adds, drops or
    replaces one character or swaps two neighbours. Two such names always share
    a form with at most one character left out, so names are joined on those
    forms, never with all others; the characters left out and their places
    then tell a slip from a chance meeting. A name that several products bear
    is also paired with itself.
    """
    clean = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    names = products.groupBy(clean.alias("name")).agg(F.count(F.lit(1)).alias("products"))
    shortened = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("form"),
        i.alias("place"), F.substring("name", i, F.lit(1)).alias("char")))
    whole = F.array(F.struct(F.col("name").alias("form"), F.lit(0).alias("place"), F.lit("").alias("char")))
    forms = names.select("name", "products", F.explode(
        F.when(F.length("name") > 0, F.concat(whole, shortened)).otherwise(whole)).alias("f")).select("name", "products", "f.*")
    a, b = forms.alias("a"), forms.alias("b")
    one_longer = (F.col("a.place") == 0) | (F.col("b.place") == 0)
    replaced = F.col("a.place") == F.col("b.place")
    swapped = (F.abs(F.col("a.place") - F.col("b.place")) == 1) & (F.col("a.char") == F.col("b.char"))
    pairs = a.join(b, (F.col("a.form") == F.col("b.form")) & (F.col("a.name") < F.col("b.name")) & (
        one_longer | replaced | swapped)).select(
        F.col("a.name").alias("name"), F.col("b.name").alias("other_name"), F.col("a.products").alias("products"),
        F.col("b.products").alias("other_products")).distinct()
    same = names.where("products > 1").select("name", F.col("name").alias("other_name"), "products",
                                              F.col("products").alias("other_products"))
    return pairs.unionByName(same)
