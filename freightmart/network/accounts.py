"""Entity resolution for duplicate client accounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.operators.graph import connected_components
from freightmart.operators.joins import join_skewed

MIN_PHONE_DIGITS = 7


def find_duplicate_client_groups(clients: DataFrame) -> DataFrame:
    """Return every client with the minimum client id and the size of its duplicate group.

    Accounts are grouped transitively if they share an email (ignoring case and surrounding
    spaces) or the digits of a phone number. Each account is linked only to the minimum id with
    that contact, so the edge count stays linear, not quadratic, for widely shared contacts.
    """
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contacts = (
        clients.select("client_id", email.alias("email"), phone.alias("phone"))
        .unpivot("client_id", ["email", "phone"], "kind", "contact")
        .filter(f"length(contact) >= IF(kind = 'phone', {MIN_PHONE_DIGITS}, 1)")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("client_id").alias("root"), F.count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    edges = join_skewed(contacts, shared_contacts, ["kind", "contact"], "inner").filter(
        "client_id != root"
    )
    components = connected_components(edges.selectExpr("client_id AS node", "root"))
    members = components.withColumnRenamed("node", "client_id")

    member_counts = members.groupBy(F.col("root").alias("group_id")).agg(
        F.expr("count(*) AS others")
    )
    client_groups = clients.join(members, "client_id", "left").selectExpr(
        "client_id", "coalesce(root, client_id) AS group_id"
    )
    return join_skewed(client_groups, member_counts, "group_id").selectExpr(
        "client_id", "group_id", "zeroifnull(others) + 1 AS group_size"
    )
