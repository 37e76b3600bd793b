"""Delivery-folder sources: a folder written from the test tables reads back to the same fact."""

from __future__ import annotations

import csv
import gzip
import io
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fullyear.operators import ingest
from fullyear.plans import batch
from fullyear.sources.store import TableStore
from fullyear.sources.tables import ExtractTables, read_tables

# Header order of the written extracts: not the table's order, with one
# extra column that the reader must ignore (made up for the test).
HEADER = ["euro", "note", "pdf_phy_id", "cassa", "tx_aic_code", "receipt_id", "fonte", "unita"]
FIELD = {
    "euro": "revenue",
    "pdf_phy_id": "outlet_id",
    "tx_aic_code": "product_code",
    "fonte": "source",
    "unita": "units",
    "note": "note",
    "receipt_id": "receipt_id",
}


def _text(value):
    return "" if value is None else str(value)


def write_delivery(tables: ExtractTables, root: str, master_path: str) -> None:
    lines: dict[str, list] = {}
    for row in tables.rows.collect():
        lines.setdefault(row.file_path, []).append(row)
    for f in tables.files.collect():
        path = os.path.join(root, f.file_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        buf = io.StringIO()
        writer = csv.writer(buf, delimiter=";", quotechar='"', lineterminator="\n")
        writer.writerow(HEADER)
        for r in lines.get(f.file_path, []):
            writer.writerow(["7" if h == "cassa" else _text(r[FIELD[h]]) for h in HEADER])
        data = buf.getvalue().encode()
        with open(path, "wb") as out:
            out.write(gzip.compress(data) if f.file_name.lower().endswith(".gz") else data)
        stamp = int(f.delivered_at.timestamp() * 1000) * 1_000_000
        os.utime(path, ns=(stamp, stamp))
    with open(master_path, "w", newline="") as out:
        writer = csv.writer(out, delimiter="|", lineterminator="\n")
        writer.writerow(["tx_aic_code", "prod_typ_code"])
        for r in tables.master.collect():
            writer.writerow([_text(r.product_code), _text(r.product_class)])


@pytest.fixture(scope="module")
def delivery(spark, small_dir):
    tables = read_tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="fullyear-delivery-")
    write_delivery(tables, os.path.join(root, "area"), os.path.join(root, "product_master.csv"))
    return tables, root


def write_extracts(bodies: dict[str, str]) -> str:
    """A made-up delivery folder with these files in its inbox."""
    root = tempfile.mkdtemp(prefix="fullyear-layout-")
    os.makedirs(os.path.join(root, "inbox"))
    for name, body in bodies.items():
        with open(os.path.join(root, "inbox", name), "wb") as out:
            out.write(gzip.compress(body.encode()))
    return root


def test_selected_files_that_cannot_be_read_fail(spark):
    good = "fonte;pdf_phy_id;tx_aic_code;unita;euro\ntx;5;012;1;1.50\n"
    root = write_extracts({"2301.gz": good, "2302.gz": "", "2315.gz": "", "2203.gz": good, "2204.gz": "not a header\n"})
    master = os.path.join(root, "products.csv")
    with open(master, "w") as out:
        out.write("code|class\n012|E\n")
    store = TableStore(spark, tempfile.mkdtemp(prefix="fullyear-load-"))
    # Files without a header: one is empty, the other has a line that is none. One is of a year not asked for.
    with pytest.raises(ValueError, match="1 file.*inbox/2302.gz"):
        batch.load_delivery_folder(spark, root, master, store, years=("23",))
    with pytest.raises(ValueError, match="2 file.*inbox/2204.gz, inbox/2302.gz"):
        batch.load_delivery_folder(spark, root, master, store)
    with open(os.path.join(root, "inbox", "2302.gz"), "wb") as out:
        out.write(gzip.compress((good * 1000).encode())[:60])  # cut off
    with pytest.raises(Exception, match="2302.gz|end of input|EOF"):
        batch.load_delivery_folder(spark, root, master, store, years=("23",)).collect()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        batch.load_delivery_folder(spark, f"{root}/nowhere", master, store)


def test_an_empty_folder_gives_an_empty_fact(spark):
    root = tempfile.mkdtemp(prefix="fullyear-nothing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="fullyear-load-"))
    master = os.path.join(tempfile.mkdtemp(prefix="fullyear-master-"), "products.csv")
    with open(master, "w") as out:
        out.write("code|class\n012|E\n")
    fact = batch.load_delivery_folder(spark, root, master, store)
    assert fact.columns == list(ingest.FACT_COLUMNS) and fact.isEmpty()


def test_batch_run_on_the_folder_equals_the_run_on_tables(spark, delivery, small_dir):
    tables, root = delivery
    on_folder = batch.run_on_delivery_folder(
        spark, os.path.join(root, "area"), os.path.join(root, "product_master.csv"),
        tempfile.mkdtemp(prefix="fullyear-folder-run-"),
    )
    on_tables = batch.run_annual_estimates(spark, small_dir, tempfile.mkdtemp(prefix="fullyear-run-"))

    def rounded(df):
        # Sums of doubles may differ in the last bits with the summation order.
        return df.select(
            *[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
        )

    assert rounded(on_folder).exceptAll(rounded(on_tables)).count() == 0
    assert rounded(on_tables).exceptAll(rounded(on_folder)).count() == 0
