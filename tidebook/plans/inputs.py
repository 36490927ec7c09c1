"""Shared inputs for the load jobs. Each source is decoded once and reused across loads."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from copy import copy
from datetime import UTC, date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.functions.dates import on_days
from tidebook.operators.keyed import estimate_size_in_bytes, union_all
from tidebook.session import run_concurrently, staged
from tidebook.sources.inputs import read_input
from tidebook.sources.responses import (
    HOLDERS,
    PRICES,
    SOURCES,
    UTXOS,
    Source,
    decode_in_bulk,
    decode_requests,
    failed,
    extract_listing_entries,
    extract_price_quotes,
    find_duplicate_requests,
    select_source_requests,
    stage_requests,
)
from tidebook.sources.tokens import deduplicate_tokens_by_unit, filter_tracked_prices
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import seed_dimensions
from tidebook.warehouse.schema import FAILED_REQUESTS
from tidebook.warehouse.writes import append_audit_records

# Event-time column of each incremental input table.
_TIME_COLUMNS = {
    "api_responses": "fetched_at",
    "lending_rates": "observed_at",
    "tvl_observations": "observed_at",
}

# Below this input size, decoding all holdings is faster than waiting for the address filter.
NARROWING_BYTES = 256 << 20
# Below this input size, shuffling all requests is faster than finding the duplicates first.
BULK_BYTES = 16 << 20


class LoadInputs:
    """Input tables for one pipeline run. `table` returns an input table by name."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = table
        self._requests: dict[Source, DataFrame] = {}
        self._decoding = {source: threading.Lock() for source in SOURCES}
        self._repeated: dict[frozenset[Source], DataFrame] = {}
        self._seeded: set[tuple[Warehouse, str]] = set()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, input_dir: str, **tables: DataFrame
    ) -> LoadInputs:
        """Read input tables from `input_dir`, using any DataFrames in `tables` as overrides."""
        return cls(
            lambda name: (
                tables[name] if name in tables else read_input(spark, input_dir, name)
            )
        )

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> LoadInputs:
        return cls(tables.__getitem__)

    def between(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> LoadInputs:
        """Filter responses, rates and observations to `[since, before)`, with predicate pushdown.

        A collection run has a single timestamp, so it is never split. Naive datetimes are treated as UTC.
        """

        def read_filtered(name: str) -> DataFrame:
            df = self.table(name)
            time_col = _TIME_COLUMNS.get(name)
            if time_col and since:
                df = df.filter(
                    col(time_col) >= since.replace(tzinfo=since.tzinfo or UTC)
                )
            if time_col and before:
                df = df.filter(
                    col(time_col) < before.replace(tzinfo=before.tzinfo or UTC)
                )
            return df

        return LoadInputs(read_filtered)

    def on_days(self, days: Collection[date]) -> LoadInputs:
        """Filter the same tables as `between` to an arbitrary set of UTC dates."""

        def read_filtered(name: str) -> DataFrame:
            df = self.table(name)
            time_col = _TIME_COLUMNS.get(name)
            return df.filter(on_days(col(time_col), days)) if time_col else df

        return LoadInputs(read_filtered)

    @cached_property
    def responses(self) -> DataFrame:
        return self.table("api_responses")

    @cached_property
    def protocols(self) -> DataFrame:
        return self.table("protocols")

    @cached_property
    def tokens(self) -> DataFrame:
        return self.table("tokens")

    def prepare(self, *sources: Source, seed: Warehouse | None = None) -> None:
        """Decode sources eagerly and concurrently instead of sequentially on first use.

        UTXOs, by far the largest source, get a dedicated scan; the other sources share one. The protocols
        and tokens they reference are written to the `seed` warehouse in parallel.
        """
        extractors = {HOLDERS: lambda: self.listings, PRICES: lambda: self.quotes}

        def decode_source(source: Source) -> DataFrame:
            self._decode_once({UTXOS} if source is UTXOS else set(sources) - {UTXOS})
            return extractors.get(source, partial(self.requests, source))()

        self._find_repeated(sources)
        steps = [partial(decode_source, source) for source in set(sources)]
        if seed is not None:
            config_tables = {
                "tokens" if source is PRICES else "protocols" for source in sources
            }
            steps.append(partial(self.seed, seed, *config_tables))
        run_concurrently(self.responses.sparkSession, *steps)

    def prepare_for(
        self,
        addresses: Callable[[], DataFrame],
        *sources: Source,
        seed: Warehouse | None = None,
    ) -> LoadInputs:
        """Run `prepare` for a load that values only a subset of addresses.

        The returned inputs may omit the holdings of other addresses. This instance stays unfiltered.
        """
        if estimate_size_in_bytes(self.responses) < NARROWING_BYTES:
            self.prepare(*sources, seed=seed)
            return self

        def decode_utxos() -> DataFrame:
            if UTXOS in self._requests:
                return self._requests[UTXOS]
            self._decode_once(set(sources) - {UTXOS})
            return self._decode(
                [UTXOS], addresses().selectExpr("address AS request_key")
            )[UTXOS]

        self._find_repeated(sources)
        prepare_other_sources = partial(
            self.prepare, *(set(sources) - {UTXOS}), seed=seed
        )
        utxos, _ = run_concurrently(
            self.responses.sparkSession, decode_utxos, prepare_other_sources
        )
        filtered_inputs = copy(self)
        filtered_inputs._requests = self._requests | {UTXOS: utxos}
        return filtered_inputs

    def seed(self, warehouse: Warehouse, *config_tables: str) -> None:
        """Seed dimensions from the named config tables ('protocols' or 'tokens'), once per run and warehouse."""
        pending = [
            name for name in config_tables if (warehouse, name) not in self._seeded
        ]
        seed_dimensions(warehouse, **{name: self.table(name) for name in pending})
        self._seeded.update((warehouse, name) for name in pending)

    def requests(self, source: Source) -> DataFrame:
        """Return one row per request to the source, whether it succeeded or failed."""
        return self._staged_requests(source).drop("has_failed")

    def _staged_requests(self, source: Source) -> DataFrame:
        self._decode_once({source})
        return self._requests[source]

    def _undecoded(self, sources: Collection[Source]) -> list[Source]:
        return [
            source
            for source in SOURCES
            if source in sources and source not in self._requests
        ]

    def _find_repeated(self, sources: Collection[Source]) -> None:
        """For large inputs, precompute the duplicate requests once for both response body scans."""
        pending = self._undecoded(sources)
        if (
            UTXOS in pending
            and len(pending) > 1
            and estimate_size_in_bytes(self.responses) >= BULK_BYTES
        ):
            self._repeated = {
                frozenset(pending): staged(
                    find_duplicate_requests(self.responses, pending)
                )
            }

    def _decode_once(self, sources: Collection[Source]) -> None:
        """Decode the sources that are not yet cached, in a single scan."""
        with ExitStack() as locks:
            # Acquire locks in a fixed order to avoid deadlocks.
            for source in self._undecoded(sources):
                locks.enter_context(self._decoding[source])
            if pending := self._undecoded(sources):
                self._requests.update(self._decode(pending))

    def _decode(
        self, sources: Sequence[Source], request_keys: DataFrame | None = None
    ) -> dict[Source, DataFrame]:
        first_source, *other_sources = sources
        if estimate_size_in_bytes(self.responses) < BULK_BYTES:
            decoded = stage_requests(
                decode_requests(
                    self.responses, first_source, request_keys, other_sources
                ),
                sources,
            )
        else:
            duplicates = next(
                (
                    df
                    for scanned, df in self._repeated.items()
                    if scanned.issuperset(sources)
                ),
                None,
            )
            decoded = decode_in_bulk(
                self.responses, first_source, request_keys, other_sources, duplicates
            )
        return {
            source: select_source_requests(decoded, source, sources)
            for source in sources
        }

    @cached_property
    def listings(self) -> DataFrame:
        """Holder listing entries per unit and run."""
        return staged(extract_listing_entries(self.requests(HOLDERS)))

    @cached_property
    def quotes(self) -> DataFrame:
        """Price quotes per tracked feed and run."""
        return staged(
            filter_tracked_prices(
                extract_price_quotes(self.requests(PRICES)), self.tokens
            )
        )

    @cached_property
    def unit_quotes(self) -> DataFrame:
        """Token `decimals` and quoted `price_usd` per `unit` and run."""
        quotes = self.quotes.join(deduplicate_tokens_by_unit(self.tokens), "feed_id")
        return quotes.select("unit", "fetched_at", "decimals", "price_usd")

    def failures(self, *sources: Source) -> DataFrame:
        """Return the sources' failed requests, which the loads skip."""
        failed_dfs = (
            self._staged_requests(source).filter("has_failed")
            for source in dict.fromkeys(sources)
        )
        return union_all(*map(failed, failed_dfs)).drop("has_failed")

    def report_failures(self, warehouse: Warehouse, *sources: Source) -> None:
        """Append the sources' failed requests to the audit table."""
        append_audit_records(
            warehouse.table(FAILED_REQUESTS), self.failures(*sources), "fetched_at"
        )
