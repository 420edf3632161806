"""The package stands alone: nothing in it reaches outside itself."""

import ast
import pathlib
import sys

import ledgerline
from ledgerline.jobs import JOBS

ROOT = pathlib.Path(ledgerline.__file__).parent


ALLOWED = {"ledgerline", "pyspark"} | set(sys.stdlib_module_names)


#: An optional subpackage with requirements of its own, which nothing else may import.
OPTIONAL = "llm"


def test_package_imports_only_itself_spark_and_the_standard_library():
    for path in ROOT.rglob("*.py"):
        if path.relative_to(ROOT).parts[0] == OPTIONAL:
            continue
        tree = ast.parse(path.read_text())
        for node in ast.walk(tree):
            names = []
            if isinstance(node, ast.Import):
                names = [a.name for a in node.names]
            elif isinstance(node, ast.ImportFrom) and node.module and node.level == 0:
                names = [node.module]
            for name in names:
                assert name.split(".")[0] in ALLOWED, (path, name)
                assert not name.startswith(f"ledgerline.{OPTIONAL}"), (path, name)


def test_every_job_plans_over_the_smallest_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for name, job in JOBS.items():
        if name.endswith("_stream") or name in ("portfolio_balance_report", "table_extract_ndjson"):
            continue
        df = job(spark, tables)
        assert len(df.schema.fields) > 0, name
