"""Match and cluster accounts by email. Null and empty emails never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, size

from martwright.functions.text import normal_email
from martwright.operators.components import connected_components, build_star_edges
from martwright.operators.joins import skew_join
from martwright.operators.pairs import (
    BLOCK_SIZE,
    build_member_blocks,
    explode_block_pairs,
)
from martwright.operators.similarity import find_pairs_within_one_edit
from martwright.sources.scratch import materialize


def _get_account_emails(accounts: DataFrame) -> DataFrame:
    return accounts.select("customer_id", normal_email("email").alias("email")).filter(
        "email != ''"
    )


def find_near_duplicate_emails(
    customers: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all account pairs whose normalized emails have an edit distance of at most 1.

    Emails are deduplicated before matching, and only matches are expanded to account pairs, via pairs of blocks.
    The output grows quadratically with the number of accounts sharing an email; `cluster_accounts_by_email`
    reports that case with one row per account.
    """
    account_blocks = build_member_blocks(
        _get_account_emails(customers), "email", "customer_id", block_size
    )
    blocks = materialize(account_blocks.select("email", "blocks", "block", "members"))
    emails = blocks.groupBy("email", "blocks").agg(
        F.sum(size("members")).alias("accounts")
    )
    fuzzy_matches = find_pairs_within_one_edit(emails, "email").select(
        "a.email", "a.blocks", "b.email", "b.blocks", "distance"
    )
    exact_matches = emails.filter("accounts > 1").selectExpr(
        "email", "blocks", "email", "blocks", "0"
    )
    # Join each side of a block pair on (email, block) to spread a skewed email's accounts across many tasks.
    block_pairs = fuzzy_matches.union(exact_matches).toDF(
        "one_email", "one_block", "other_email", "other_block", "distance"
    )
    for side in ("one", "other"):
        join_keys = [f"{side}_email", f"{side}_block"]
        block_pairs = block_pairs.withColumn(
            join_keys[1], explode(sequence(lit(0), col(join_keys[1]) - 1))
        ).hint("merge")
        block_pairs = skew_join(
            block_pairs, blocks.drop("blocks").toDF(*join_keys, side), join_keys
        )
    return (
        explode_block_pairs(
            block_pairs.filter("distance > 0 OR one_block <= other_block"),
            "one",
            "other",
        )
        .filter("distance > 0 OR one_block < other_block OR one < other")
        .selectExpr(
            "least(one, other) AS customer_id",
            "greatest(one, other) AS other_customer_id",
            "distance",
        )
    )


def cluster_accounts_by_email(customers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Assign each current or historical account to a cluster using connected components over shared emails."""
    account_versions = customers.selectExpr(
        "customer_id", "email", "true AS is_current"
    ).union(extracts.selectExpr("customer_id", "email", "false"))
    edges = build_star_edges(
        _get_account_emails(account_versions).distinct(), "customer_id", ["email"]
    )
    cluster_members = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    accounts = (
        account_versions.groupBy("customer_id")
        .agg(F.max("is_current").alias("is_current"))
        .join(cluster_members, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    return (
        skew_join(accounts, cluster_sizes, "cluster_id", "left")
        .select("customer_id", "cluster_id", "cluster_size", "is_current")
        .fillna(1, ["cluster_size"])
    )
