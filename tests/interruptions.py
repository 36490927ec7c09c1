"""Stopping a job at the worst moments: when a write's files are there but do not count yet."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from unittest import mock

from pyspark.errors import StreamingQueryException

from tidebook.warehouse.table import Table


class Stopped(Exception):
    """Stands for a killed process."""


def run_with_injected_failures(job: Callable[[], object]) -> int:
    """Rerun the job until it ends, stopping it once at a write to each table. Returns the stops."""
    publish, already_stopped = Table._publish, set()

    def publish_or_stop(table, version):
        if version.folders and table.spec.name not in already_stopped:
            already_stopped.add(table.spec.name)
            raise Stopped
        publish(table, version)

    with mock.patch.object(Table, "_publish", publish_or_stop):
        for stops in count():
            try:
                job()
                return stops
            except Stopped:
                continue
            except StreamingQueryException as error:
                if Stopped.__name__ not in str(error):
                    raise
