"""Reading ERP views from an OData service as a Spark data source (``spark.read.format("odata")``).

Options:

* ``view`` (required): the view name, such as ``Sales``.
* ``url``, ``user``, ``password``, ``timeout`` (seconds, default 30): the service and its basic
  authentication; logins come only from these options. TLS certificates are verified.
* ``page_size``: rows per request. With it, the row count is asked for first and every page becomes one
  input partition read on the executors (``order_by`` keeps pages stable); without it, one partition follows
  the service's next links.
* ``top``: a row cap sent to the service.
* ``filter_pushdown``: ``true`` when the session sets ``spark.sql.python.filterPushdown.enabled``; equality
  filters on columns are then pushed to the service as ``$filter`` (string values quoted, quotes doubled).
  Otherwise Spark applies every filter after the scan.

Errors are raised, never turned into empty tables. Columns come from the view's declared record, with
field names trimmed and lower-cased and numbers accepted as JSON numbers or numeric text. A view without a declared record comes as one
column ``record`` of JSON text, which ``learned_views.typed_records`` turns into a typed table.

Each response becomes one Arrow record batch. ``replay`` decodes recorded responses by the same code, from any storage that Spark reads.
"""

from __future__ import annotations

import base64
import json
import math
import re
import sys
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from grainledger.sources.pages import MORE_RECORDS, NUMBER, RECORDS, TEXT, WHOLE

_PLAIN_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
VIEWS = RECORDS | MORE_RECORDS
_KIND_TYPES = {TEXT: StringType(), WHOLE: LongType(), NUMBER: DoubleType()}
_ARROW_TYPES = {TEXT: pa.string(), WHOLE: pa.int64(), NUMBER: pa.float64()}


def view_schema(view: str) -> StructType:
    fields = VIEWS.get(view)
    if not fields:
        return StructType([StructField("record", StringType())])
    return StructType([StructField(n, _KIND_TYPES[k]) for n, (k, _) in fields.items()])


def quote(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def filter_expression(filters: list[tuple[str, object]]) -> str | None:
    """``FIELD eq value`` tests joined by ``and``; field names are sent upper-case as the views name them."""
    if not filters:
        return None
    return " and ".join(f"{name.upper()} eq {quote(value)}" for name, value in filters)


def request_url(base: str, view: str, filters=(), top=None, skip=None, order_by=None, count=False) -> str:
    params = {"$format": "json"}
    expr = filter_expression(list(filters))
    if expr:
        params["$filter"] = expr
    if top is not None:
        params["$top"] = str(int(top))
    if skip:
        params["$skip"] = str(int(skip))
    if order_by:
        params["$orderby"] = order_by
    path = f"{base.rstrip('/')}/{urllib.parse.quote(view)}" + ("/$count" if count else "")
    return path + "?" + urllib.parse.urlencode(params, quote_via=urllib.parse.quote)


def body_rows(body: str) -> list | None:
    """The elements of one response body's row array: d.results, else d.EntitySets, else value; None without such an array."""
    data = json.loads(body)
    rows = None
    if isinstance(data, dict):
        d = data.get("d")
        if isinstance(d, dict) and "results" in d:
            rows = d["results"]
        elif isinstance(d, dict) and "EntitySets" in d:
            rows = d["EntitySets"]
        elif "value" in data:
            rows = data["value"]
    return rows if isinstance(rows, list) else None


def next_link(body: str) -> str | None:
    data = json.loads(body)
    if isinstance(data, dict):
        d = data.get("d")
        if isinstance(d, dict) and isinstance(d.get("__next"), str):
            return d["__next"]
        if isinstance(data.get("@odata.nextLink"), str):
            return data["@odata.nextLink"]
    return None


def _number(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return value
    if isinstance(value, str) and _PLAIN_NUMBER.fullmatch(value.strip()):
        text = value.strip()
        return int(text) if "." not in text else float(text)
    return None


def _typed(value, kind: str):
    if value is None:
        return None
    if kind == TEXT:
        return value if isinstance(value, str) else json.dumps(value)
    number = _number(value)
    if number is None:
        return None
    if kind == NUMBER:
        return float(number)
    return int(number) if float(number).is_integer() and abs(number) < 2**63 else None


def record_batch(elements: list, view: str) -> pa.RecordBatch:
    """The elements that are JSON objects as typed rows of the view."""
    records = [e for e in elements if isinstance(e, dict)]
    kinds = {name: kind for name, (kind, _) in VIEWS.get(view, {}).items()}
    if not kinds:
        return pa.RecordBatch.from_arrays([pa.array([json.dumps(r) for r in records], pa.string())], ["record"])
    columns = {name: [None] * len(records) for name in kinds}
    for i, record in enumerate(records):
        for raw, value in record.items():
            name = raw.strip().lower()
            if name in columns and columns[name][i] is None:
                columns[name][i] = _typed(value, kinds[name])
    return pa.RecordBatch.from_arrays([pa.array(values, _ARROW_TYPES[kinds[name]]) for name, values in columns.items()], list(columns))


class PagePartition(InputPartition):
    def __init__(self, skip=None, top=None):
        super().__init__(None)
        self.skip, self.top = skip, top


class HttpTransport:
    def __init__(self, options: dict):
        self.base = options["url"]
        self.timeout = float(options.get("timeout", 30))
        user, password = options.get("user"), options.get("password")
        self.auth = None
        if user is not None:
            token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
            self.auth = f"Basic {token}"

    def get(self, url: str) -> str:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        if self.auth:
            request.add_header("Authorization", self.auth)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read().decode("utf-8")


class ODataReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = dict(options)
        self.schema = schema
        self.view = self.options["view"]
        self.pushed: list[tuple[str, object]] = list(json.loads(self.options.get("filters", "{}")).items())
        unknown = {name for name, _ in self.pushed} - set(schema.fieldNames())
        if unknown:
            raise ValueError(f"{self.view} has no field {', '.join(sorted(unknown))}")
        if self.options.get("page_size") and not self.options.get("order_by"):
            raise ValueError("page_size needs order_by: pages of an unordered view may overlap")

    def _top(self):
        return int(self.options["top"]) if self.options.get("top") else None

    def partitions(self):
        top = self._top()
        page_size = self.options.get("page_size")
        if not page_size:
            return [PagePartition(top=top)]
        page_size = int(page_size)
        transport = HttpTransport(self.options)
        total = int(transport.get(request_url(self.options["url"], self.view, self.pushed, count=True)).strip())
        if top is not None:
            total = min(total, top)
        pages = max(1, math.ceil(total / page_size))
        return [PagePartition(skip=i * page_size, top=min(page_size, total - i * page_size)) for i in range(pages)]

    def read(self, partition: PagePartition) -> Iterator[pa.RecordBatch]:
        transport = HttpTransport(self.options)
        received = 0  # elements as sent, objects or not: the next request skips them all

        def request() -> str:
            top = None if partition.top is None else partition.top - received
            return request_url(self.options["url"], self.view, self.pushed, top=top,
                               skip=(partition.skip or 0) + received, order_by=self.options.get("order_by"))

        url = request()
        while url:
            body = transport.get(url)
            rows = body_rows(body)
            if rows is None:
                raise ValueError(f"the service's answer for {self.view} holds no rows array: {body[:200]}")
            if partition.top is not None:
                rows = rows[:partition.top - received]
            yield record_batch(rows, self.view)
            received += len(rows)
            if partition.top is not None and received >= partition.top:
                return
            # A service may send fewer rows than asked for; a page range ends when it is complete or nothing comes.
            url = next_link(body) or (request() if rows and self.options.get("page_size") else None)


class ODataFilteringReader(ODataReader):
    """The reader with equality filters pushed to the service; used when the session enables Python data
    source filter pushdown (``filter_pushdown`` option)."""

    def pushFilters(self, filters):
        names = set(self.schema.fieldNames())
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in names and isinstance(
                    f.value, (str, int, float)):
                self.pushed.append((f.attribute[0], f.value))
            elif self._top() is not None:
                raise ValueError("a cap (top) would cut rows before this filter is applied; pass equality tests in the "
                                 "filters option, or read without top")
            else:
                yield f


class ODataDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "odata"

    def schema(self):
        return view_schema(self.options["view"])

    def reader(self, schema: StructType) -> DataSourceReader:
        if str(self.options.get("filter_pushdown", "false")).lower() == "true":
            return ODataFilteringReader(self.options, schema)
        return ODataReader(self.options, schema)


def filter_pushdown_enabled(spark) -> bool:
    """Whether the session lets Python data sources take filters (then pass ``filter_pushdown=true``)."""
    return str(spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")).lower() == "true"


def register(spark) -> None:
    """Make ``spark.read.format("odata")`` available in this session.

    The source's classes are shipped to the Python workers by value, so the workers do not need this
    package installed.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ODataDataSource)


def replay(pages: DataFrame, view: str, filters: dict[str, object] | None = None, top: int | None = None, mode: str = "FAILFAST") -> DataFrame:
    """The rows of ``view`` from recorded response ``pages`` (view_name, body), as the service's answers would give them.

    ``filters`` (equality by column) and the row cap ``top`` are applied as the service applies them, filters first. A page that can't be read
    raises an error; with the mode ``DROPMALFORMED`` it counts as a failed request and is left out.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0).to_pylist():
                try:
                    rows = body_rows(body)
                except ValueError:
                    rows = None
                if rows is not None:
                    yield record_batch(rows, view)
                elif mode != "DROPMALFORMED":
                    raise ValueError(f"a recorded page of {view} holds no rows array: {body[:200]}")

    rows = pages.where(F.col("view_name") == view).select("body").mapInArrow(decode, view_schema(view))
    for name, value in (filters or {}).items():
        rows = rows.where(F.col(name) == value)
    return rows if top is None else rows.limit(top)
