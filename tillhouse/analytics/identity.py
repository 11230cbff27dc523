"""Identity resolution for customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_lower
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup, skew_join


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group records that share a customer key, email or phone number, directly or transitively.

    Records that share an identifier are linked to their minimum ``customer_id`` rather than
    pairwise, so a placeholder phone on a million records creates a million edges, not a trillion.
    """
    identifiers = {
        "key": F.col("customer_key"),
        "email": ascii_lower(F.trim("email")),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
    }
    customer_identifiers = (
        customers.withColumns(identifiers)
        .unpivot("customer_id", list(identifiers), "kind", "value")
        .filter("value != ''")
    )
    anchors = customer_identifiers.groupBy("value", "kind").agg(
        F.min("customer_id").alias("anchor"), F.count("*").alias("holders")
    )
    edges = skew_join(
        customer_identifiers, anchors.filter("holders > 1"), ["value", "kind"]
    )
    components = connected_components(edges, "customer_id", "anchor").toDF(
        "customer_id", "root"
    )

    members = lookup(customers, components, "customer_id").select(
        "customer_id",
        "customer_key",
        F.coalesce("root", "customer_id").alias("group_id"),
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("customer_key").alias("key_count"),
    )
    return lookup(members, group_stats, "group_id").select(
        "customer_id", *group_stats.columns
    )
