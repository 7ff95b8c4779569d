"""Audits of the customer id to loyalty card mapping, to review before merging customers by card."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import money_total, total
from tillhouse.gold.customers import IS_CUSTOMER
from tillhouse.gold.facts import read_unpriced_lines
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.registry import job
from tillhouse.storage.scratch import checkpoint


def count_identifier_combinations(lines: DataFrame) -> DataFrame:
    """Count lines, orders, customers and cards by loyalty flag and presence of an id and a card."""
    presence_flags = aliased_columns(
        has_user_id=IS_CUSTOMER, has_card="printed_card_number IS NOT NULL"
    )
    return lines.groupBy("is_loyalty", *presence_flags).agg(
        *aliased_columns(
            line_count="count(*)",
            item_revenue=money_total("item_price"),
            order_count="count(DISTINCT order_id)",
            customer_count="count(DISTINCT user_id)",
            card_count="count(DISTINCT printed_card_number)",
        )
    )


def group_customers_by_shared_cards(lines: DataFrame) -> DataFrame:
    """Group customers who are linked by shared cards, directly or transitively.

    Each card is attributed to the holder with the lowest user id. Only cards with multiple holders
    create edges, so the iterative connected components step runs on a small fraction of customers.
    """
    identified_lines = lines.filter(IS_CUSTOMER).selectExpr(
        "user_id", "printed_card_number AS card"
    )
    customer_cards = checkpoint(identified_lines.distinct())
    cards = (
        customer_cards.filter("card IS NOT NULL")
        .groupBy("card")
        .agg(*aliased_columns(first_holder="min(user_id)", holders="count(*)"))
    )
    shared_cards = broadcast_if_small(cards.filter("holders > 1").drop("holders"))
    components = connected_components(
        customer_cards.join(shared_cards, "card").select("user_id", "first_holder")
    )

    customer_dfs = [
        customer_cards.select("user_id"),
        cards.selectExpr("first_holder AS user_id", "1 AS cards"),
        components.toDF("user_id", "group_id"),
    ]
    customer_aggs = aliased_columns(
        group_id="coalesce(min(group_id), user_id)", cards=total("cards")
    )
    customers = checkpoint(
        union_by_name(customer_dfs).groupBy("user_id").agg(*customer_aggs)
    )
    groups = customers.groupBy("group_id").agg(
        *aliased_columns(members="count(*)", all_cards="sum(cards)")
    )
    return customers.join(
        broadcast_if_small(groups.filter("members > 1")), "group_id", "left"
    ).selectExpr(
        "user_id",
        "group_id",
        "coalesce(members, 1) AS group_customer_count",
        "coalesce(all_cards, cards) AS group_card_count",
    )


@job
def loyalty_identifier_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how the loyalty flag, customer id and printed card number co-occur."""
    return count_identifier_combinations(read_unpriced_lines(spark, source_dir))


@job
def customer_card_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the customer ids that are linked through shared loyalty cards."""
    return group_customers_by_shared_cards(read_unpriced_lines(spark, source_dir))
