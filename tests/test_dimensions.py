"""Tests for star schema surrogate keys and India customer entity resolution. All names are fictional."""

from tests.builders import create_dataframe, header, create_order_lines, sale
from tests.comparison import assert_matches_sql, assert_same_rows
from tillhouse.dimensions import india_customers, queries, star_schema
from tillhouse.dimensions.sql import STAR_MEMBER_TOTALS_SQL
from tillhouse.sources.feeds import INDIA_ORDERS


def test_dimension_member_totals_match_order_lines(spark, odd_data):
    members_df = queries.star_schema_load(spark, odd_data)
    assert_matches_sql(members_df.drop("member_key"), odd_data, STAR_MEMBER_TOTALS_SQL)
    assert (
        members_df.select("dimension", "member_key").dropna().distinct().count()
        == members_df.count()
    )


def test_reload_preserves_existing_surrogate_keys_and_adds_new_ones(spark, warehouse):
    def load_customers(*customer_ids: str | None) -> dict:
        star_schema.load_star_schema(
            create_order_lines(
                spark, [sale(customer_id=customer_id) for customer_id in customer_ids]
            ),
            warehouse,
        )
        members = (
            star_schema.compute_member_totals(warehouse)
            .filter("dimension = 'customer'")
            .collect()
        )
        return {
            member.key_2: (member.member_key, member.line_count) for member in members
        }

    first_load = load_customers("M", None)
    second_load = load_customers("A", None, None, "Z")
    assert (second_load["M"], second_load[None]) == (
        (first_load["M"][0], 0),
        (first_load[None][0], 2),
    )
    assert len({key for key, _ in second_load.values()}) == 4


def test_hash_collisions_resolve_to_unique_surrogate_keys(spark, warehouse):
    def load_customers(customer_ids: range) -> dict:
        lines_df = create_order_lines(
            spark,
            [
                sale(customer_id, customer_id=str(customer_id))
                for customer_id in customer_ids
            ],
        )
        star_schema.load_star_schema(lines_df, warehouse, key_bits=7)
        members = (
            star_schema.compute_member_totals(warehouse)
            .filter("dimension = 'customer'")
            .collect()
        )
        assert_same_rows(
            [(int(m.key_2), m.line_count, m.total_sales) for m in members],
            [(n, 1, n) for n in customer_ids],
        )
        return {member.member_key: member.key_2 for member in members}

    first_load = load_customers(range(20))
    second_load = load_customers(range(40))
    assert len(second_load) == 40 and first_load.items() < second_load.items()
    # Without collisions, there would be one version for the empty table and one for each load.
    assert warehouse.table("curated", "star_customer").version().number > 3


def test_india_customers_are_resolved_by_name_and_location(spark):
    # (order ID, customer name, city, expected customer's first order ID, expected match rule)
    orders = [
        ("01", "Marisol", "Alpur", "01", "same_name"),
        ("02", " MARISÓL", "alpur, East", "01", "same_name"),
        ("03", "Marisol", "Alpur", "01", "same_name"),
        ("04", "Marsol", "Alpur", "01", "dropped_letter"),
        ("05", "Marisol", "Faraway", "01", "other_place"),
        ("06", "Marisal", "Alpur", "06", "same_name"),
        ("07", "Tovik", "Alpur", "07", "same_name"),
        ("08", "Tovik", "Alpur", "07", "same_name"),
        ("09", "Tovik", "Belpur", "09", "same_name"),
        ("10", "Tovik", "Belpur", "09", "same_name"),
        ("11", "Tovik", "Faraway", "11", "same_name"),
        ("12", None, "Alpur", "12", "no_name"),
        ("13", " ", "Alpur", "13", "no_name"),
    ]
    headers = [
        header(order_id, customer_name=name, city=city)
        for order_id, name, city, _, _ in orders
    ]
    headers[2]["state"] = None
    resolved_df = india_customers.resolve_customers(
        create_dataframe(spark, INDIA_ORDERS.schema, [*headers, headers[0], {}])
    )
    expected = [
        (order_id, customer_key, rule) for order_id, _, _, customer_key, rule in orders
    ]
    assert_same_rows(
        resolved_df.select("order_id", "customer_key", "matched_by"), expected
    )
