"""Entity resolution: find records that probably refer to the same municipality, company or site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, md5, nullif, replace, unhex

from forecourt.functions.text import name_key
from forecourt.operators.components import label_clusters, link_by_shared_key
from forecourt.operators.ranking import first_per_key
from forecourt.operators.similarity import link_by_single_edit, levenshtein_join
from forecourt.runtime import scratch


def suggest_municipalities(
    match_audit: DataFrame, municipality_dim: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest official name in the same state for each unmatched name, breaking ties by lowest code."""
    key_columns = ["state", "name_key"]
    unmatched = scratch.materialize(
        match_audit.filter("NOT matched")
        .groupBy("state", name_key("municipality").alias("name_key"))
        .agg(F.sum("observations").alias("observations"))
    ).filter("name_key != ''")
    official = municipality_dim.select(
        "state", name_key("municipality").alias("name_key"), "code", "municipality"
    )
    official = scratch.materialize(first_per_key(official, key_columns)).filter(
        "name_key != ''"
    )
    candidates = (
        levenshtein_join(unmatched, official, ["state"], "name_key", max_distance)
        .join(official.withColumnRenamed("name_key", "match"), ["state", "match"])
        .selectExpr(
            *key_columns,
            "code AS suggested_code",
            "municipality AS suggested_name",
            "distance"
        )
    )
    return unmatched.join(
        first_per_key(candidates, key_columns, ["distance", "suggested_code"]),
        key_columns,
        "left",
    )


def seller_alias_clusters(seller_volumes: DataFrame) -> DataFrame:
    """Cluster seller keys into connected components linked by single-character edits, ignoring spaces."""
    compact_key = replace("seller_key", lit(" "))
    seller_keys = scratch.materialize(
        seller_volumes.groupBy("vendedor")
        .count()
        .groupBy(name_key("vendedor").alias("seller_key"))
        .agg(F.sum("count").alias("row_count"))
        .withColumns({"compact": compact_key, "node": unhex(md5(compact_key))})
    ).filter("seller_key != ''")
    edges = link_by_single_edit(
        seller_keys.select("node", "compact").distinct(), "node", "compact"
    )
    clusters = label_clusters(seller_keys, edges, "node", "seller_key")
    return clusters.selectExpr(
        "seller_key", "cluster AS cluster_key", "cluster_size", "row_count"
    )


def outlet_site_clusters(registry_entries: DataFrame) -> DataFrame:
    """Cluster tax ids into connected components linked by shared addresses, such as an outlet and its successors."""
    parts = [
        nullif(name_key(name), lit("")) for name in ("state", "municipality", "address")
    ]
    site_key = concat(parts[0], lit("|"), parts[1], lit("|"), parts[2])
    outlet_sites = scratch.materialize(
        registry_entries.filter("tax_id_valid")
        .select("tax_id", site_key.alias("site"))
        .distinct()
    )
    outlets = outlet_sites.groupBy("tax_id").agg(count("site").alias("sites"))
    edges = link_by_shared_key(
        outlet_sites.filter("site IS NOT NULL"), "tax_id", "site"
    )
    clusters = label_clusters(outlets, edges, "tax_id", "tax_id")
    return clusters.selectExpr(
        "tax_id", "cluster AS cluster_id", "cluster_size", "sites"
    )
