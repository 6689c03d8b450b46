"""Tables published as messages can be rebuilt from them."""

import json

import pytest

from keelson.jobs import warehouse
from keelson.sources.messages import decode_rows, encode_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_messages_give_back_the_tables(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    messages = warehouse.publish_raw_tables_job(spark, root)
    for name in ("app_users", "web_events", "shop_orders"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        sent = messages.where(messages.topic == name)
        back = decode_rows(sent, table.schema)
        assert sent.count() == table.count()
        assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_values_are_plain_json(spark):
    row = spark.sql("""SELECT 7L AS id, CAST(1.50 AS DECIMAL(12,2)) AS amount, DATE'2026-03-01' AS day, TIMESTAMP_NTZ'1970-01-01 00:00:01.000002' AS at,
                    CAST(NULL AS STRING) AS note, ' a\t' AS text, to_utc_timestamp('1970-01-02', 'UTC') AS seen""")
    message = encode_rows(row, "id").first()
    assert message["key"] == "7"
    assert json.loads(message["value"]) == {"id": 7, "amount": 1.5, "day": "2026-03-01", "at": 1.000002, "note": None, "text": " a\t", "seen": 86400}
