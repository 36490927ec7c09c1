"""The single load path for fact tables: validate, quarantine, resolve surrogate keys and write."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from tidebook.functions.dates import time_id, utc_day
from tidebook.functions.names import NATIVE_SYMBOL, NATIVE_UNIT
from tidebook.operators.constraints import (
    Constraints,
    accepted,
    get_rejected_rows,
    with_violations,
)
from tidebook.operators.keyed import (
    BROADCAST_ROW_LIMIT,
    first_per_key,
    join_salted,
    last_per_key,
    sort_prefix,
    union_all,
)
from tidebook.session import run_concurrently, staged_with
from tidebook.warehouse.dimensions import (
    add_days,
    read_id_lookup,
    protocol_ids,
    symbol_ids,
    unit_ids,
)
from tidebook.warehouse.schema import TableSpec
from tidebook.warehouse.store import Warehouse
from tidebook.warehouse.table import Table
from tidebook.warehouse.writes import (
    LOAD_JOIN_RATIO,
    OBSERVATION_ORDER,
    BatchStats,
    insert_missing,
    quarantine,
    replace_if_newer,
)

# Maps each natural key column of the incoming rows to its surrogate key column.
_ID_COLUMNS = {
    "protocol_name": "protocol_id",
    "asset_symbol": "asset_id",
    "unit": "asset_id",
}
# For each natural key, the column that flags valid rows with no matching dimension member.
_UNSEEN_FLAGS = {name: f"has_unseen_{name}" for name in _ID_COLUMNS}

# An optional input column that is constant within a key and has few rows per value. Input that is already
# partitioned by it is validated and deduplicated without another shuffle. The column is not stored.
KEY_GROUP = "key_group"


@dataclass(frozen=True)
class LoadReport:
    """Counts for the batch a job submitted to a table: distinct valid keys, quarantined rows and days covered."""

    job: str
    table: str
    keys: int
    set_aside: int
    days: int


def insert_facts(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame | Sequence[DataFrame],
    job: str,
    order: Sequence[str] = OBSERVATION_ORDER,
    also_required: Sequence[str] = (),
    bulk: bool = False,
) -> LoadReport:
    """Insert the first valid row for each new key, leaving existing rows unchanged.

    Input rows carry natural keys (`protocol_name`, `asset_symbol` or `unit`) instead of ids, and are dated
    by the UTC day of `observed_at`. New members are added to the dimensions, and rows that violate a
    constraint are quarantined under the `job` name. For `bulk`, see `insert_missing`.

    `rows` may be several DataFrames with disjoint keys. Each is deduplicated separately to preserve its partitioning.
    """
    dfs = [rows] if isinstance(rows, DataFrame) else rows
    deduped = union_all(
        *(
            _validate_and_deduplicate(
                spec, df, partial(first_per_key, order=order), also_required
            )
            for df in dfs
        )
    )
    return _write_facts(
        warehouse,
        spec,
        deduped,
        job,
        partial(insert_missing, bulk=bulk, join_ratio=LOAD_JOIN_RATIO),
        order,
    )


def upsert_facts(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, job: str
) -> LoadReport:
    """Load rows like `insert_facts`, but keep the latest row per key, whether existing or incoming."""
    deduped = _validate_and_deduplicate(
        spec, rows, partial(last_per_key, order=OBSERVATION_ORDER)
    )
    return _write_facts(
        warehouse, spec, deduped, job, replace_if_newer, OBSERVATION_ORDER
    )


def resolve_facts(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    job: str,
    dedup_fn: Callable[..., DataFrame] = first_per_key,
) -> DataFrame:
    """Run `insert_facts` up to the write, returning the valid row `dedup_fn` picks per key in the table's schema."""
    batch = _StagedBatch(
        warehouse,
        _validate_and_deduplicate(
            spec, rows, partial(dedup_fn, order=OBSERVATION_ORDER)
        ),
    )
    facts, _ = run_concurrently(
        warehouse.spark,
        partial(batch.facts, OBSERVATION_ORDER),
        partial(batch.set_aside, job),
    )
    return facts.selectExpr(*spec.typed(facts.columns))


def constraints_for(
    spec: TableSpec, columns: Sequence[str], also_required: Sequence[str] = ()
) -> Constraints:
    """Build the table's constraints in terms of the input columns."""
    target_columns = {name: _ID_COLUMNS.get(name, name) for name in columns}
    dtypes = {
        name: spec.columns[target]
        for name, target in target_columns.items()
        if target in spec.columns
    }
    required = [name for name in dtypes if target_columns[name] not in spec.optional]
    decimal_types = {
        name: dtype for name, dtype in dtypes.items() if dtype.startswith("decimal")
    }
    return Constraints((*required, *also_required), decimal_types)


def _validate_and_deduplicate(
    spec: TableSpec,
    rows: DataFrame,
    dedup_fn: Callable[..., DataFrame],
    also_required: Sequence[str] = (),
) -> DataFrame:
    """Return one valid row per key and each distinct invalid row, with `time_id` and `violations` added."""
    if KEY_GROUP in rows.columns:
        rows = rows.repartition(KEY_GROUP)
    validated = with_violations(
        rows, constraints_for(spec, rows.columns, also_required)
    )
    validated = validated.withColumn("time_id", time_id(utc_day("observed_at")))
    key_columns = [
        name
        for name in validated.columns
        if name != "time_id" and _ID_COLUMNS.get(name, name) in spec.key
    ]
    dedup_key = [
        KEY_GROUP if KEY_GROUP in rows.columns else sort_prefix(*key_columns),
        "time_id",
        *key_columns,
    ]
    # Key invalid rows by their full contents, so that only exact duplicates of them are dropped.
    invalid_row_key = when(size("violations") > 0, struct(*rows.columns))
    return dedup_fn(validated, [*dedup_key, invalid_row_key]).drop(KEY_GROUP)


class _StagedBatch:
    """A validated and deduplicated batch, staged with the surrogate keys that already exist.

    The staging write also collects the days, row counts and dimensions with missing members; only those are updated.
    Invalid rows and rows with unresolved keys go to separate files, so each later step reads only the rows it needs.
    """

    def __init__(self, warehouse: Warehouse, deduped: DataFrame):
        self._warehouse = warehouse
        self._columns = deduped.columns
        natural_keys = [name for name in _ID_COLUMNS if name in self._columns]
        is_valid = expr("size(violations) = 0")
        flags = {
            "is_valid": is_valid,
            **{
                _UNSEEN_FLAGS[name]: is_valid & _is_unresolved(name)
                for name in natural_keys
            },
        }
        self._rows, metrics = staged_with(
            _with_ids(
                deduped,
                {name: read_id_lookup(warehouse, name) for name in natural_keys},
            ).withColumns(flags),
            list(flags),
            valid=count_if(is_valid),
            invalid=count_if(~is_valid),
            days=collect_set(when(is_valid, col("time_id"))),
            **{name: count_if(_UNSEEN_FLAGS[name]) for name in natural_keys},
        )
        self._unseen = {name: metrics[name] for name in natural_keys if metrics[name]}
        self.extent = BatchStats(metrics.valid, sorted(metrics.days))
        self.invalid = metrics.invalid

    def facts(self, order: Sequence[str]) -> DataFrame:
        """Insert missing dimension members and return the valid rows with all ids resolved."""
        valid_rows = accepted(self._rows.filter("is_valid"))
        facts = _with_new_members(
            self._warehouse, valid_rows, self.extent.periods, self._unseen, order
        )
        return facts.drop("is_valid", *_UNSEEN_FLAGS.values())

    def set_aside(self, job: str) -> None:
        if self.invalid:
            invalid_rows = get_rejected_rows(self._rows.filter("NOT is_valid"))
            quarantine(
                self._warehouse,
                job,
                invalid_rows.select(*self._columns).drop("time_id"),
            )


def _write_facts(
    warehouse: Warehouse,
    spec: TableSpec,
    deduped: DataFrame,
    job: str,
    write_fn: Callable[[Table, DataFrame, BatchStats], object],
    order: Sequence[str],
) -> LoadReport:
    batch = _StagedBatch(warehouse, deduped)

    def write_valid_rows() -> None:
        if batch.extent.rows:
            write_fn(warehouse.table(spec), batch.facts(order), batch.extent)

    run_concurrently(warehouse.spark, write_valid_rows, partial(batch.set_aside, job))
    return LoadReport(
        job, spec.name, batch.extent.rows, batch.invalid, len(batch.extent.periods)
    )


def _is_unresolved(name: str) -> Column:
    return isnotnull(name) & isnull(_ID_COLUMNS[name])


def _with_ids(rows: DataFrame, id_lookups: Mapping[str, DataFrame]) -> DataFrame:
    for name, id_lookup in id_lookups.items():
        rows = join_salted(
            rows.drop(_ID_COLUMNS[name]), id_lookup, name, NATIVE_UNIT, NATIVE_SYMBOL
        )
    return rows


def _with_new_members(
    warehouse: Warehouse,
    rows: DataFrame,
    days: Collection[int],
    unresolved: Mapping[str, int],
    order: Sequence[str],
) -> DataFrame:
    """Insert missing days and members, then join only the rows without an id, which `unresolved` counts per column."""
    resolvers = {
        "protocol_name": partial(protocol_ids, order=order),
        "asset_symbol": symbol_ids,
        "unit": unit_ids,
    }
    _, *id_lookups = run_concurrently(
        warehouse.spark,
        partial(add_days, warehouse, days),
        *(
            partial(
                resolvers[name],
                warehouse,
                rows.filter(_UNSEEN_FLAGS[name]),
                few=count <= BROADCAST_ROW_LIMIT,
            )
            for name, count in unresolved.items()
        ),
    )
    if not unresolved:
        return rows
    lacks_id = reduce(or_, (col(_UNSEEN_FLAGS[name]) for name in unresolved))
    return union_all(
        rows.filter(~lacks_id),
        _with_ids(rows.filter(lacks_id), dict(zip(unresolved, id_lookups))),
    )
