"""Read and write small Parquet tables without Spark."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq

from downrange.schemas import (
    FEED_RESPONSES,
    LAUNCH_FEED,
    PAYLOAD_FEED,
    ROCKET_FEED,
    STORED_TABLES,
)

TABLES = {
    table.name: table
    for table in (
        *STORED_TABLES,
        ROCKET_FEED,
        LAUNCH_FEED,
        PAYLOAD_FEED,
        FEED_RESPONSES,
    )
}
_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_rows(path, name, rows):
    """Write dicts to one Parquet file with the named table's schema; missing columns are null."""
    columns = TABLES[name].columns
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **tables):
    """Write all nine tables and return the folder path. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(Path(folder) / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_rows(folder, name):
    """Read a table as a list of dicts, handling `.link` files and year partitions."""
    folder = Path(str(folder).removeprefix("file:"))
    if (link_file := folder / f"{name}.link").exists():
        folder = folder.with_name(link_file.read_text())
    path = folder / f"{name}.parquet"
    partition_schema = (
        pa.schema({"year": pa.int32()}) if any(path.glob("year=*")) else None
    )
    return pq.read_table(
        path, partitioning=ds.partitioning(partition_schema, flavor="hive")
    ).to_pylist()


def feed(*batches):
    """Build feed rows from one list of records per batch. Each record is a dict or a raw string."""
    batch_records = [
        (i, record) for i, batch in enumerate(batches, 1) for record in batch
    ]
    return [
        {
            "seq": seq,
            "batch_id": batch_id,
            "fetched_at": datetime(2024, 1, batch_id),
            "doc": record if isinstance(record, str) else json.dumps(record),
        }
        for seq, (batch_id, record) in enumerate(batch_records, 1)
    ]


def launch_record(launch_id, name=None, **fields):
    """Build a launch feed record with all required fields populated."""
    name = name or f"Name of {launch_id}"
    return {
        "id": launch_id,
        "name": name,
        "flight_number": 1,
        "upcoming": False,
        **fields,
    }


def launch(launch_id, **columns):
    """Build a `launches` table row with all required columns populated."""
    defaults = {"name": f"Name of {launch_id}", "flight_number": 1, "upcoming": 0}
    return {"id": launch_id, "date_key": launch_id, **defaults, **columns}
