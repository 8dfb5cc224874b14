"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.text import match_key
from starcart.operators.graphs import connected_components
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import ScratchSpace

# Normalized phone numbers excluded from matching: empty, or the sign-up form's placeholder.
PLACEHOLDER_PHONES = ("", "999000000000")


def link_accounts(accounts: DataFrame) -> DataFrame:
    """Map each ``cliente_id`` to a ``person_id`` (lowest linked account id) and an account count.

    Accounts are linked, directly or transitively, when they share an ``email`` (ignoring case and
    padding) or the same digits in ``phone``. Each account gets an edge to the lowest id sharing its
    contact, which avoids a quadratic number of edges for widely shared contacts.
    """
    with ScratchSpace(accounts.sparkSession) as scratch:
        contacts = scratch.materialize(_extract_contacts(accounts))
        contact_stats = contacts.groupBy("contact").agg(
            F.min("a").alias("b"), F.count("*").alias("count")
        )
        components = connected_components(
            lookup_join(contacts, contact_stats.filter(F.col("count") > 1), "contact")
        )

    linked_counts = components.groupBy(F.col("root").alias("person_id")).agg(
        F.count("*").alias("others")
    )
    resolved_accounts = (
        accounts.select("cliente_id")
        .join(components.withColumnRenamed("node", "cliente_id"), "cliente_id", "left")
        .withColumn("person_id", F.coalesce("root", "cliente_id"))
    )
    account_count = (1 + F.coalesce("others", F.lit(0))).alias("accounts")
    return lookup_join(resolved_accounts, linked_counts, "person_id", "left").select(
        "cliente_id", "person_id", account_count
    )


def _extract_contacts(accounts: DataFrame) -> DataFrame:
    """Return one row per account ``a`` and normalized ``contact``, skipping nulls and placeholders."""
    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    contact_map = F.create_map(
        F.lit("email"), match_key("email"), F.lit("phone"), phone_digits
    )
    is_placeholder = (F.col("kind") == "phone") & F.col("value").isin(
        *PLACEHOLDER_PHONES
    )
    return (
        accounts.select("cliente_id", F.explode(contact_map).alias("kind", "value"))
        .filter(F.col("value").isNotNull() & ~is_placeholder)
        .select(
            F.col("cliente_id").alias("a"),
            F.concat_ws(":", "kind", "value").alias("contact"),
        )
    )
