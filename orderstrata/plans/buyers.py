"""Point-in-time buyer features and identity resolution across accounts."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.functions import rules, times
from orderstrata.operators.changelog import first_inserts
from orderstrata.operators.components import connected_components
from orderstrata.operators.joins import salted_join
from orderstrata.operators.ordered import OrderedGroups, max_value, total
from orderstrata.schemas import MONEY_SUM
from orderstrata.session import materialized

LOOKBACK_MICROS = {"24h": times.MICROS_PER_DAY, "30d": 30 * times.MICROS_PER_DAY}


def point_in_time_features(changes: DataFrame) -> DataFrame:
    """For each new valid order, compute the buyer's order count and spend over the previous 24 hours and 30 days.

    A sliding window would re-aggregate its whole frame for every row, which is quadratic for a high-volume buyer.
    Instead, each order emits a positive delta when it is placed and a negative delta when it expires from each
    lookback window. A running sum over strictly earlier events gives the features.
    """
    event_micros = times.epoch_micros("change_time").alias("moment")
    new_orders = (
        first_inserts(changes, ["order_id"])
        .filter(rules.is_valid_order())
        .select(
            "order_id",
            "user_id",
            "change_time",
            F.expr("bigint(total_amount * 100) AS cents"),
            event_micros,
        )
    )
    events = new_orders.withColumn(
        "age", F.explode(F.lit([0, *LOOKBACK_MICROS.values()]))
    ).selectExpr(
        "order_id",
        "user_id",
        "cents",
        "age",
        "moment + age AS moment",
        "IF(age = 0, change_time, NULL) AS placed_time",
    )

    measures = {"previous_time": max_value("placed_time")}
    features = []
    for name, micros in LOOKBACK_MICROS.items():
        sign = f"CASE age WHEN 0 THEN 1 WHEN {micros} THEN -1 END"
        measures |= {
            f"orders_{name}": total(F.expr(sign)),
            f"cents_{name}": total(F.expr(f"{sign} * cents")),
        }
        features += [
            f"orders_{name}",
            F.expr(f"cents_{name} * 0.01").cast(MONEY_SUM).alias(f"spend_{name}"),
        ]
    return (
        OrderedGroups(changes.select("user_id", event_micros), ["user_id"], "moment")
        .before(events, **measures)
        .filter("age = 0")
        .select("order_id", "user_id", "placed_time", *features, "previous_time")
    )


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared email or phone number.

    The group id is the smallest user id in the group. Accounts sharing a contact are linked to its smallest user id
    rather than pairwise, so the number of edges is linear in the number of accounts.
    """
    email_sql = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    accounts = materialized(
        users.selectExpr("user_id", f"{email_sql} AS email", "trim(phone) AS phone")
    )
    contacts_sql = ", ".join(
        f"IF({name} NOT IN ('', '{rules.USER_PLACEHOLDERS[name]}'), concat('{name}:', {name}), NULL)"
        for name in ("email", "phone")
    )
    contacts = accounts.selectExpr(
        "user_id", f"explode(array({contacts_sql})) AS contact"
    ).filter("contact IS NOT NULL")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("user_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = salted_join(
        contacts, shared_contacts, "contact", "inner", spread_by="user_id"
    )

    components = connected_components(
        edges.selectExpr("first_holder AS a", "user_id AS b")
    )
    members = materialized(components.withColumnRenamed("node", "user_id"))
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_accounts = salted_join(
        members, groups, "component", "inner", spread_by="user_id"
    )
    return accounts.join(linked_accounts, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(group_id, user_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
