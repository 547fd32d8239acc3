"""Building small source tables for tests: rows given as dicts, missing columns NULL, declared schemas."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import types as T

from grainledger.sources.tables import TABLE_SCHEMAS


def table(spark, name: str, rows: list[dict]):
    schema = T._parse_datatype_string(TABLE_SCHEMAS[name])
    data = []
    for r in rows:
        out = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and isinstance(f.dataType, T.DecimalType):
                v = decimal.Decimal(str(v))
            out.append(v)
        data.append(tuple(out))
    return spark.createDataFrame(data, schema)


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 1, 8, 11, 0) + dt.timedelta(minutes=minute)


def sale(order: str, material: str | None, qty: int, net, cost, company: str = "K1", line: str = "000010",
         channel: str = "10", area: str = "North", row_id: int | None = None, posted: int = 0, step: int = 1,
         description: str | None = None, game: int = 1) -> dict:
    return {"row_id": row_id if row_id is not None else int(order) * 100 + int(line) // 10 + posted * 10_000_000,
            "company_code": company, "game_id": game, "sales_order_number": order, "line_item": line,
            "sim_round": 1, "sim_step": step, "material_number": material,
            "material_description": description if description is not None else (f"Desc {material}" if material else None),
            "distribution_channel": channel, "area": area, "quantity": qty, "quantity_delivered": qty,
            "net_value": net, "cost": cost, "currency": "EUR", "posted_at": at(posted)}


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
