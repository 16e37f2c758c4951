"""Entry point for running a job, from source ingestion through to its marts."""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.refine import refine
from cupel.plans.declaration import LAYERS, Job, Mart, Source
from cupel.plans.run import Run, Write
from cupel.quality.checks import evaluate_checks
from cupel.sources.extract import SOURCE_FILE, extract, add_lineage
from cupel.sources.files import read_files, relative_path
from cupel.sources.lake import Lake
from cupel.sources.scratch import materialize, scratch_folder
from cupel.threads import run_concurrently

Tables = Mapping[str, DataFrame]


def run_job(
    job: Job,
    lake: Lake,
    *,
    layers: Iterable[str] = LAYERS,
    tables: Collection[str] | None = None,
    source_base: str | None = None,
    inputs: Tables | None = None,
    run_id: str | None = None,
    backfill: bool = False,
) -> Run:
    """Overwrite the job's tables in the selected layers, always in Bronze, Silver, Gold order.

    Each layer reads only the persisted upstream layer, so any layer or subset of ``tables`` can be
    refreshed independently. ``source_base`` overrides the configured directory, and ``inputs`` maps
    source names to DataFrames to use instead of their files. Row counts, durations and check
    results are appended to the job's audit tables, even if a quality gate or error aborts the run.

    For Bronze tables with ``slice_by``, a ``backfill`` overwrites only the partitions present in
    the source. Other partitions are untouched, and Bronze checks run only on the new data.
    """
    selected_layers = set(layers)
    if unknown := selected_layers - set(LAYERS):
        raise ValueError(f"unknown layers {sorted(unknown)}; choose from {LAYERS}")
    if unknown := set(tables or ()) - {
        table.name for table in (*job.sources, *job.marts)
    }:
        raise ValueError(f"job {job.name!r} has no tables named {sorted(unknown)}")
    partitioned_sources = {source.name for source in job.sources if source.slice_by}
    if backfill and any(
        s.key_filter and s.key_filter.table in partitioned_sources for s in job.sources
    ):
        raise ValueError(
            "a table that gives keys to another cannot be backfilled in slices"
        )
    if backfill and not partitioned_sources:
        raise ValueError(f"job {job.name!r} has no source with slices to backfill")
    read_raw = _raw_reader(job, lake.spark, source_base, inputs)

    def read_table(layer: str, name: str) -> DataFrame:
        return lake.read(layer, job.name, name)

    with Run(lake, job.name, run_id) as run:
        for layer in sorted(selected_layers, key=LAYERS.index):
            writes = _plan_writes(job, layer, read_raw, read_table, backfill)
            selected_writes = [
                write for write in writes if tables is None or write.name in tables
            ]
            run.publish(layer, selected_writes, job.strict)
    return run


def check_job(
    job: Job,
    lake: Lake,
    *,
    source_base: str | None = None,
    inputs: Tables | None = None,
    run_id: str | None = None,
) -> Run:
    """Dry-run the job, evaluating and recording all its checks without publishing its tables.

    Each source is read once into scratch storage. Downstream layers stay lazy, so their checks
    scan only the columns they need. Deduplicated tables are materialized, because each consumer
    would otherwise repeat the shuffle and might keep different rows. A check that raises an error
    fails without affecting the others.
    """
    spark = lake.spark
    read_raw = _raw_reader(job, spark, source_base, inputs)
    dedup_tables = {
        ("silver", s.name) for s in job.sources if s.silver and s.silver.dedup
    }
    table_dfs: dict[tuple[str, str], DataFrame] = {}

    def build_table(layer: str, write: Write) -> None:
        df = write.build(lambda name: table_dfs[layer, name])
        table_id = layer, write.name
        table_dfs[table_id] = materialize(df) if table_id in dedup_tables else df

    scratch_dir, table_checks = scratch_folder(spark, "trial"), []
    dry_run = Run(Lake(spark, scratch_dir.uri), job.name, run_id)
    with Run(lake, job.name, dry_run.run_id) as run:
        dry_run.publish(
            "bronze", _plan_writes(job, "bronze", read_raw, None), strict=False
        )
        run.checks += dry_run.checks
        for source in job.sources:
            table_dfs["bronze", source.name] = dry_run.lake.read(
                "bronze", job.name, source.name
            )
        for layer in LAYERS[1:]:
            writes = _plan_writes(
                job, layer, read_raw, lambda *table_id: table_dfs[table_id]
            )
            run_concurrently(
                spark, [partial(build_table, layer, write) for write in writes]
            )
            table_checks += [
                ((layer, write.name), write.checks) for write in writes if write.checks
            ]
        tasks = [
            partial(evaluate_checks, table_dfs[table_id], checks)
            for table_id, checks in table_checks
        ]
        for (table_id, _), results in zip(table_checks, run_concurrently(spark, tasks)):
            run.record_checks(*table_id, results)
    scratch_dir.remove()
    return run


def extract_bronze_rows(
    source: Source, raw: DataFrame, earlier: Callable[[str], DataFrame]
) -> DataFrame:
    """Filter and project raw rows, then add lineage. ``earlier`` reads other Bronze tables."""
    select_cols, keys_df = source.select, None
    if source.key_filter:
        keys_df = earlier(source.key_filter.table).select(source.key_filter.column)
    has_file_lineage = source.trace_files and SOURCE_FILE in raw.columns
    if has_file_lineage and select_cols and "*" not in select_cols:
        select_cols = [*select_cols, SOURCE_FILE]
    df = extract(raw, where=source.where, select=select_cols, keys=keys_df)
    return add_lineage(df, F.col(SOURCE_FILE) if has_file_lineage else source.file)


def query_tables(tables: Tables, query: str) -> DataFrame:
    """Run SQL against the named tables without leaking or replacing session temp views."""
    spark = next(iter(tables.values())).sparkSession
    placeholders = {name: f"table{index}" for index, name in enumerate(tables)}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{key}}})" for name, key in placeholders.items()
    )
    body = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes}\n(\n{body}\n)", **{placeholders[n]: tables[n] for n in tables}
    )


def _plan_writes(
    job: Job,
    layer: str,
    raw: Callable[[Source], DataFrame],
    upstream: Callable[[str, str], DataFrame] | None,
    backfill: bool = False,
) -> list[Write]:
    make_write = partial(Write, allow_schema_change=job.allow_schema_change)
    silver_sources = [source for source in job.sources if source.silver is not None]
    if layer == "bronze":
        return [
            make_write(
                s.name,
                partial(_build_bronze, s, raw),
                s.bronze_checks,
                s.slice_by,
                partial=is_partial,
            )
            for s in job.sources
            for is_partial in [backfill and bool(s.slice_by)]
        ]
    if layer == "silver":
        return [
            make_write(
                s.name,
                partial(_build_silver, s, upstream),
                s.silver_checks,
                s.partition_by,
            )
            for s in silver_sources
        ]
    silver = (
        {s.name: upstream("silver", s.name) for s in silver_sources}
        if job.marts
        else {}
    )
    return [
        make_write(
            mart.name,
            partial(_build_gold, mart, silver),
            mart.checks,
            mart.partition_by,
        )
        for mart in job.marts
    ]


def _build_bronze(
    source: Source, raw: Callable, earlier: Callable[[str], DataFrame]
) -> DataFrame:
    return extract_bronze_rows(source, raw(source), earlier)


def _build_silver(source: Source, upstream: Callable, _earlier: Callable) -> DataFrame:
    return refine(upstream("bronze", source.name), source.silver)


def _build_gold(mart: Mart, silver: Tables, _earlier: Callable) -> DataFrame:
    return (
        mart.query(silver) if callable(mart.query) else query_tables(silver, mart.query)
    )


def _raw_reader(
    job: Job, spark: SparkSession, source_base: str | None, inputs: Tables | None
) -> Callable[[Source], DataFrame]:
    inputs, base_path = inputs or {}, source_base or job.source_base
    if unknown := set(inputs) - {source.name for source in job.sources}:
        raise ValueError(f"job {job.name!r} has no sources named {sorted(unknown)}")

    def read_raw(source: Source) -> DataFrame:
        if source.name in inputs:
            return inputs[source.name]
        df = read_files(
            spark,
            base_path,
            source.file,
            source.format,
            options=source.options,
            schema=source.schema,
            keep_new_fields=source.keep_new_fields,
            keep_raw=source.keep_raw,
        )
        if source.trace_files:
            return df.withColumn(SOURCE_FILE, relative_path(spark, base_path))
        return df

    return read_raw
