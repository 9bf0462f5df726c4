"""Schema, primary key and storage layout definitions for every table the jobs read or write."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """Table definition. ``unique`` lists the non-key columns whose values must be unique.

    ``bulky`` marks a large table, which is written in evenly sized files and never copied on append.
    """

    columns: dict[str, str]
    key: tuple[str, ...] = ("id",)
    unique: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bulky: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


CATALOG_TABLES = {
    "benchmarks": TableSpec(
        dict(
            id="bigint",
            name="string",
            generate_function="string",
            hash_function="string",
            watched_paths="array<string>",
        ),
        unique=("name",),
    ),
    "bench_functions": TableSpec(
        dict(
            id="bigint",
            name="string",
            benchmark_id="bigint",
            x_label="string",
            y_label="string",
        ),
        unique=("name",),
    ),
    "tests": TableSpec(
        dict(
            id="bigint",
            function_id="bigint",
            x="bigint",
            y="bigint",
            hash_value="int",
            seed_value="double",
        )
    ),
    "system_configs": TableSpec(
        dict(id="string", cpu_info="string", os_info="string", created_at="timestamp")
    ),
    "commits": TableSpec(
        dict(
            id="bigint",
            commit_hash="string",
            parent_hash="string",
            summary="string",
            commit_time="timestamp",
        ),
        unique=("commit_hash",),
    ),
    "repo_files": TableSpec(
        dict(id="bigint", file_path="string"), unique=("file_path",)
    ),
    "commit_files": TableSpec(
        dict(commit_id="bigint", file_id="bigint"),
        key=("commit_id", "file_id"),
        sort_by=("file_id",),
    ),
    "benchmark_files": TableSpec(
        dict(id="bigint", benchmark_id="bigint", file_id="bigint")
    ),
    "compilations": TableSpec(
        dict(system_config_id="string", commit_id="bigint", executable_hash="string"),
        key=("system_config_id", "commit_id"),
    ),
    "results": TableSpec(
        dict(
            id="string",
            measure_type="string",
            x="array<double>",
            y="array<double>",
            r_squared="double",
            slope="double",
            intercept="double",
            iterations="bigint",
            benchmark_id="bigint",
            system_config_id="string",
            commit_id="bigint",
            test_id="bigint",
            benchmark_duration_us="bigint",
            result_at="timestamp",
        ),
        partition_by=("system_config_id",),
        bulky=True,
    ),
}

INCOMING_TABLES = {
    "history_exports": TableSpec(
        dict(
            chunk_no="bigint",
            log_text="string",
            commit_objects="array<struct<commit_hash:string,message:string,epoch:bigint>>",
        ),
        key=("chunk_no",),
    ),
    "runner_feed": TableSpec(
        dict(
            message_key="string",
            kind="string",
            sent_at="timestamp",
            system_config_id="string",
            commit_id="bigint",
            benchmark_id="bigint",
            test_id="bigint",
            measure_type="string",
            x="array<double>",
            y="array<double>",
            iterations="bigint",
            hash_value="int",
            started_at="timestamp",
            ended_at="timestamp",
            host=(
                "struct<arch:string,cores:bigint,vendor_id:string,brand:string,"
                "os_name:string,kernel_version:string,os_version:string>"
            ),
            executable="binary",
        ),
        key=("message_key",),
    ),
    "suite_requests": TableSpec(
        dict(
            request_id="bigint",
            name="string",
            generate_function="string",
            hash_function="string",
            max_size="bigint",
            watched_paths="array<string>",
            function_specs="array<struct<name:string,x_label:string,y_label:string>>",
            extra_cases="array<struct<function_name:string,x:bigint,y:bigint>>",
        ),
        key=("request_id",),
    ),
}

AUXILIARY_TABLES = {
    "result_builds": TableSpec(
        dict(result_id="string", executable_hash="string"), key=("result_id",)
    ),
    "release_tags": TableSpec(dict(id="bigint", name="string", commit_hash="string")),
    "comparison_requests": TableSpec(
        dict(request_id="bigint", base_ref="string", head_ref="string"),
        key=("request_id",),
    ),
}

RUN_COLUMNS = {
    name: dtype
    for name, dtype in INCOMING_TABLES["runner_feed"].columns.items()
    if name not in ("kind", "host", "executable")
}

_REJECTED_HEADER_COLUMNS = dict(
    chunk_no="bigint",
    line_no="bigint",
    commit_hash="string",
    parent_hash="string",
    paths="array<string>",
    reason="string",
)

QUARANTINE_TABLES = {
    "rejected_headers": TableSpec(
        _REJECTED_HEADER_COLUMNS, key=("chunk_no", "line_no", "commit_hash")
    ),
    "rejected_log_headers": TableSpec(
        {"file_name": "string", **_REJECTED_HEADER_COLUMNS},
        key=("file_name", "line_no", "commit_hash"),
    ),
    "superseded_results": TableSpec(
        {
            **CATALOG_TABLES["results"].columns,
            "measured_hash": "string",
            "current_hash": "string",
        }
    ),
    "unanswered_comparisons": TableSpec(
        {**AUXILIARY_TABLES["comparison_requests"].columns, "reason": "string"},
        key=("request_id",),
    ),
    "rejected_runs": TableSpec(
        {**RUN_COLUMNS, "reason": "string"}, key=("message_key",)
    ),
    "rejected_builds": TableSpec(
        dict(
            message_key="string",
            sent_at="timestamp",
            system_config_id="string",
            commit_id="bigint",
            executable_hash="string",
            reason="string",
        ),
        key=("message_key",),
    ),
    "refused_requests": TableSpec(
        {**INCOMING_TABLES["suite_requests"].columns, "reason": "string"},
        key=("request_id", "reason"),
    ),
    "dangling_links": TableSpec(
        dict(commit_id="bigint", file_id="bigint"), key=("commit_id", "file_id")
    ),
}

_WORK_ITEM_COLUMNS = dict(
    commit_id="bigint",
    commit_hash="string",
    benchmark_id="bigint",
    benchmark_name="string",
    test_id="bigint",
    count_results="bigint",
    run_order="bigint",
)

OUTPUT_TABLES = {
    "unknown_parents": TableSpec(
        dict(id="bigint", commit_hash="string", parent_hash="string")
    ),
    "result_messages": TableSpec(
        dict(id="string", message_key="string", result_at="timestamp")
    ),
    "installed_requests": TableSpec(
        dict(request_id="bigint", benchmark_id="bigint"), key=("benchmark_id",)
    ),
    "planned_tests": TableSpec(
        dict(
            request_id="bigint",
            origin="string",
            entry_no="bigint",
            x="bigint",
            y="bigint",
            replica="int",
            function_name="string",
            test_id="bigint",
            seed_value="double",
        ),
        key=("test_id",),
    ),
    "work_lists": TableSpec(
        {"system_config_id": "string", **_WORK_ITEM_COLUMNS},
        key=("system_config_id", "run_order"),
        partition_by=("system_config_id",),
        sort_by=("run_order",),
    ),
    "first_work_list": TableSpec(_WORK_ITEM_COLUMNS, key=("run_order",)),
    "changed_answers": TableSpec(
        dict(
            message_key="string",
            test_id="bigint",
            system_config_id="string",
            commit_id="bigint",
            expected="int",
            actual="int",
        ),
        key=("message_key",),
    ),
    "evaluated_digests": TableSpec(
        dict(test_id="bigint", hash_value="int"), key=("test_id",)
    ),
    "changed_evaluations": TableSpec(
        dict(test_id="bigint", expected="int", actual="int"), key=("test_id", "actual")
    ),
    "cycle_newcomers": TableSpec(
        dict(system_config_id="string", cycle="bigint"),
        key=("system_config_id", "cycle"),
    ),
    "release_changes": TableSpec(
        dict(
            name="string",
            commit_id="bigint",
            commit_hash="string",
            summary="string",
            benchmark_id="bigint",
            benchmark_name="string",
            slower="boolean",
            faster="boolean",
        ),
        key=("name", "commit_id", "benchmark_id"),
    ),
    "system_aliases": TableSpec(
        dict(system_config_id="string", canonical_id="string"),
        key=("system_config_id",),
    ),
}

TABLES = (
    CATALOG_TABLES
    | INCOMING_TABLES
    | AUXILIARY_TABLES
    | QUARANTINE_TABLES
    | OUTPUT_TABLES
)
