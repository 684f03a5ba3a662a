"""Pure-Python reference store that applies records one at a time to verify the set-based load."""

from downrange.plans.ingest.flatten_sql import (
    EXPLODE_LAUNCH_CORES,
    FLATTEN_LAUNCHES,
    FLATTEN_PAYLOADS,
    FLATTEN_ROCKETS,
)
from downrange.schemas import STORED_TABLES
from tests.support.compare import query
from tests.support.tables import read_rows

REQUIRED_LAUNCH_FIELDS = ("id", "name", "flight_number", "upcoming")


class StoreModel:
    """Load the stored tables from a folder and apply its feeds in batch order."""

    def __init__(self, folder):
        self.tables = {
            table.name: [{**row, "seq": None} for row in read_rows(folder, table.name)]
            for table in STORED_TABLES
        }
        self.last_core_id = max(
            (row["id"] for row in self.tables["launch_cores"]), default=0
        )
        self.skipped = []
        self.ledger = []
        self.skips_per_batch = {}
        self.unlinked_after = {}

        feeds = [
            read_rows(folder, f"{name}_feed")
            for name in ("rocket", "launch", "payload")
        ]
        self._rockets, self._launches, self._payloads = (
            {row["seq"]: row for row in _query_as_dicts(sql, folder)}
            for sql in (FLATTEN_ROCKETS, FLATTEN_LAUNCHES, FLATTEN_PAYLOADS)
        )
        self._cores = _query_as_dicts(
            f"{EXPLODE_LAUNCH_CORES} ORDER BY seq, pos", folder
        )
        for batch_id in sorted({row["batch_id"] for rows in feeds for row in rows}):
            seqs = (
                sorted(r["seq"] for r in rows if r["batch_id"] == batch_id)
                for rows in feeds
            )
            skipped_before = len(self.skipped)
            status = self._apply_batch(*seqs)
            self.skips_per_batch[batch_id] = len(self.skipped) - skipped_before
            payload_launch_ids = [row["launch_id"] for row in self.tables["payloads"]]
            self.unlinked_after[batch_id] = payload_launch_ids.count(None)
            row_counts = (
                len(self.tables[name])
                for name in ("launches", "launch_cores", "payloads")
            )
            self.ledger.append((batch_id, status, *row_counts, self.last_core_id))

    def _apply_batch(self, rocket_seqs, launch_seqs, payload_seqs):
        rockets = [self._rockets[seq] for seq in rocket_seqs]
        launches = [self._launches[seq] for seq in launch_seqs]
        required_values = [rocket["name"] for rocket in rockets]
        required_values += [
            row[field] for row in launches for field in REQUIRED_LAUNCH_FIELDS
        ]
        if None in required_values:
            return "refused"
        for rocket in rockets:
            self._replace("rockets", rocket, "id", "name")
        for launch in launches:
            self._apply_launch(launch)
        launch_ids = {launch["id"] for launch in self.tables["launches"]}
        for seq in payload_seqs:
            if seq in self._payloads and self._payloads[seq]["launch_id"] in launch_ids:
                self._replace("payloads", dict(self._payloads[seq]), "id")
            else:
                self.skipped.append(seq)
        return "loaded"

    def _apply_launch(self, launch):
        replaced_ids = {
            row["id"] for row in self._replace("launches", launch, "id", "name")
        }
        cores = [
            row
            for row in self.tables["launch_cores"]
            if row["launch_id"] not in replaced_ids
        ]
        for core in self._cores:
            if core["seq"] == launch["seq"]:
                self.last_core_id += 1
                cores.append({**core, "id": self.last_core_id})
        self.tables["launch_cores"] = cores
        for payload in self.tables["payloads"]:
            if payload["launch_id"] in replaced_ids:
                payload["launch_id"] = None
        dates_row = {"launch_id": launch["id"], "seq": launch["seq"]}
        self._replace("launch_dates", dates_row, "launch_id")

    def _replace(self, table_name, new_row, *unique_keys):
        def has_key_conflict(row):
            return any(
                new_row[key] is not None and new_row[key] == row[key]
                for key in unique_keys
            )

        rows = self.tables[table_name]
        self.tables[table_name] = [
            *(row for row in rows if not has_key_conflict(row)),
            new_row,
        ]
        return [row for row in rows if has_key_conflict(row)]


def _query_as_dicts(sql, folder):
    result = query(sql, folder)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]
