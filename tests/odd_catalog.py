"""A small catalogue of deliberate edge cases. All data, including the malformed text, is synthetic test data."""

import hashlib
import math
import random

from perfdelta.settings import DEFAULT_BASELINE
from tests.support import at, commit_hash, write_catalog

SYSTEMS = [f"system-{name}" for name in ("0", "1", "2", "a", "b", "é")]
UNKNOWN_SYSTEM = "system/unknown=7"

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "line\nbreak",
    "crlf\r\nend\r",
    "説明 🙂",
]
EDGE_CASE_TEXTS += ["\\N", "#", '""']
PATHS = [
    *(f"src/core/file{i}.c" for i in range(12)),
    *(f"src/Core/deep/er/{text}.h" for text in EDGE_CASE_TEXTS),
    "README",
    "/rooted//twice/",
    "not\\a\\folder",
    *(f"vendor/part{i % 3}/file{i}.c" for i in range(150)),
]

CPU_INFO_JSON = '{"arch":"x86_64","cores":8,"vendor_id":"V","brand":"Br\\u00e4nd  "}'
OS_INFO_JSON = '{"name":"Linux","kernel_version":"6.1","os_version":"<unknown>"}'
HOST_PROFILE = dict(
    arch="x86_64",
    cores=8,
    vendor_id="V",
    brand="Bränd  ",
    os_name="Linux",
    kernel_version="6.1",
)


def write_edge_case_catalog(catalog_dir, seed: int = 1) -> str:
    rng = random.Random(seed)
    commits = _make_commits(rng)
    tests = _make_tests(rng)
    commit_ids = [commit["id"] for commit in commits]
    tables = dict(
        benchmarks=_make_suites(),
        bench_functions=_make_functions(),
        tests=tests,
        system_configs=_make_systems(),
        commits=commits,
        repo_files=[dict(id=3 * i + 1, file_path=path) for i, path in enumerate(PATHS)],
        commit_files=_make_commit_files(rng, commit_ids),
        compilations=_make_compilations(rng, commit_ids),
        results=_make_results(rng, commit_ids, tests),
        history_exports=_make_history_exports(rng, commits),
        runner_feed=_make_runner_feed(rng, commit_ids),
        suite_requests=_make_suite_requests(rng),
    )
    tags = _make_release_tags(rng, commits)
    return write_catalog(
        catalog_dir,
        **tables,
        result_builds=_make_result_builds(rng, tables["results"]),
        release_tags=tags,
        comparison_requests=_make_comparison_requests(rng, commits, tags),
    )


def _with_duplicates(rows):
    return rows + rows[::7]


def _sample_with_edge_cases(rng, default, *edge_cases, share=0.08):
    return rng.choice(edge_cases) if rng.random() < share else default


def _make_suites():
    watched_paths_by_suite = {
        "sums": [PATHS[0], PATHS[0], None, PATHS[1], "planned.c", "planned.c"],
        "Sums": [PATHS[1], PATHS[14], "planned.c"],
        "größe": [PATHS[2]],
        "idle": [],
    }
    return [
        dict(
            id=suite_id,
            name=name,
            generate_function="draw_text" if name == "idle" else "draw_integer",
            hash_function="digest_integer" if suite_id == 1 else "digest_other",
            watched_paths=paths,
        )
        for suite_id, (name, paths) in enumerate(watched_paths_by_suite.items(), 1)
    ]


def _make_functions():
    functions = [("big_add", 1, "b"), ("big_sqrt", 1, None), ("Big_div", 2, "b")]
    functions += [("lost_mul", 5, "b"), ("idle_mul", 4, "b")]
    return [
        dict(
            id=function_id, name=name, benchmark_id=suite_id, x_label="a", y_label=label
        )
        for function_id, (name, suite_id, label) in enumerate(functions, 1)
    ]


def _make_tests(rng):
    cases = [
        (1, 1, 1),
        (1, 1, 1),
        (1, 2, 8),
        (1, 4, 4),
        (1, 1, None),
        (2, 1, None),
        (2, 1, None),
        (2, 9, None),
    ]
    cases += [(3, 5, 2), (3, 0, 3), (3, 2, 40000), (4, 2, 2), (5, 1, 1), (6, 1, 1)]
    return [
        dict(
            id=n,
            function_id=f,
            x=x,
            y=y,
            hash_value=rng.choice([None, 7]),
            seed_value=rng.uniform(-1, 1),
        )
        for n, (f, x, y) in enumerate(cases, 1)
    ]


def _make_systems():
    json_pairs = [
        (CPU_INFO_JSON, OS_INFO_JSON),
        (
            '{ "brand": "Bränd  ", "vendor_id": "V", "cores": 0.8e1, "arch": "x86_64" }',
            OS_INFO_JSON,
        ),
        ('{"arch":"aarch64","cores":0,"vendor_id":null,"brand":null}', OS_INFO_JSON),
        ('{"arch":"x86_64","brand":"cut off', OS_INFO_JSON),
        ('{"arch":"x86_64","brand":"cut off', OS_INFO_JSON),
        (CPU_INFO_JSON.replace("nd  ", "nd"), OS_INFO_JSON),
    ]
    return [
        dict(id=system_id, cpu_info=cpu_info, os_info=os_info, created_at=at(-(i % 2)))
        for i, (system_id, (cpu_info, os_info)) in enumerate(zip(SYSTEMS, json_pairs))
    ]


def _make_commits(rng):
    """Build a commit graph with a long chain, branches, a commit with many children, several roots and two cycles."""
    hashes = [DEFAULT_BASELINE if i == 20 else commit_hash(i) for i in range(90)]
    hashes[88:] = [hashes[88].upper(), hashes[89] + "\n"]
    parents = [
        hashes[max(i - _sample_with_edge_cases(rng, 1, 2, 3, 7, share=0.2), 0)]
        for i in range(90)
    ]
    parents[60:75] = [DEFAULT_BASELINE] * 15
    parents[0], parents[45], parents[55], parents[80], parents[84] = (
        None,
        "abc123",
        None,
        hashes[82],
        hashes[84],
    )
    ids = [3 * i + (2**33 if i > 50 else 0) for i in range(90)]
    for first, second in [(3, 30), (26, 27), (10, 58), (41, 70)]:
        ids[first], ids[second] = ids[second], ids[first]
    return [
        dict(
            id=ids[i],
            commit_hash=hashes[i],
            parent_hash=parents[i],
            summary=[None, *EDGE_CASE_TEXTS][i % 11],
            commit_time=_sample_with_edge_cases(rng, at(rng.uniform(-4e7, 0)), None),
        )
        for i in range(90)
    ]


def _make_commit_files(rng, commit_ids):
    """Build commit-file links with small and large commits, a hot file, orphaned references and duplicates."""
    links = {
        (max(commit_ids) + 2, 1),
        (-5, 1),
        (commit_ids[30], 3 * len(PATHS)),
        (commit_ids[31], 3 * len(PATHS)),
    }
    for i, commit_id in enumerate(commit_ids):
        start = rng.randrange(22)
        file_indices = [
            *range(start, start + rng.randrange(4)),
            *rng.sample(range(len(PATHS)), 3),
        ]
        file_indices.append(_sample_with_edge_cases(rng, 22, 0, 1, 2, share=0.3))
        if i % 20 == 7:
            file_indices += rng.sample(range(25, len(PATHS)), 70)
        links |= {
            (commit_id, 3 * file_index + 1) for file_index in file_indices if i % 13
        }
    return _with_duplicates(
        [
            dict(commit_id=commit_id, file_id=file_id)
            for commit_id, file_id in sorted(links)
        ]
    )


def _make_compilations(rng, commit_ids):
    digests = [None, *(hashlib.sha512(content).hexdigest() for content in (b"a", b"b"))]
    builds = [
        dict(
            system_config_id=system_id,
            commit_id=commit_id,
            executable_hash=rng.choice(digests),
        )
        for system_id in [*SYSTEMS[:3], UNKNOWN_SYSTEM]
        for commit_id in rng.sample([*commit_ids, -5], 50)
    ]
    return _with_duplicates(builds)


def _make_results(rng, commit_ids, tests):
    """Build skewed results: one system has full coverage, and its hot cells hold far more rows than the rest."""
    rows, time_scale = [], 1.0
    for i, commit_id in enumerate([*commit_ids, -5]):
        time_scale *= _sample_with_edge_cases(rng, 1, 1.4, 1 / 1.4, share=0.3)
        for system_factor, system_id in enumerate([*SYSTEMS[:4], UNKNOWN_SYSTEM], 1):
            if system_factor > 1 and (rng.random() < 0.3 or not 15 <= i < 40):
                continue
            for test in [*tests, dict(id=99, function_id=1, x=1)]:
                suite_id = {1: 1, 2: 1, 3: 2}.get(test["function_id"]) or rng.choice(
                    [1, 4, 9]
                )
                scale = _sample_with_edge_cases(
                    rng, 0.37, 0.0, -1.0, 0.2, 3e6, 1e-5, share=0.05
                )
                base_slope = time_scale * system_factor * (test["x"] + 1) ** 3 * scale
                is_hot = (i, system_factor, test["id"]) in [(20, 1, 1), (21, 1, 1)]
                slot = dict(
                    benchmark_id=suite_id,
                    system_config_id=system_id,
                    commit_id=commit_id,
                    test_id=test["id"],
                )
                rows += [
                    slot | measurement
                    for measurement in _make_measurements(rng, base_slope, is_hot)
                ]
    return [row | dict(id=f"result-{i}") for i, row in enumerate(rows)]


def _make_measurements(rng, base_slope, is_hot):
    noise = _sample_with_edge_cases(rng, 0.02, 0.0, 0.3, share=0.25)
    count = 300 if is_hot else _sample_with_edge_cases(rng, 3, 1, 2, 11, share=0.4)
    slopes = [base_slope * math.exp(rng.gauss(0, noise)) for _ in range(count)]
    for slope in slopes:
        yield dict(
            measure_type=_sample_with_edge_cases(
                rng, "time", "cycles", "cycles", "Time"
            ),
            x=[1.0, 2.0, 4.0],
            y=_sample_with_edge_cases(
                rng,
                [slope, 2 * slope, 4 * slope],
                [],
                [1.0, None, 2.0],
                [math.nan] * 3,
                share=0.02,
            ),
            r_squared=_sample_with_edge_cases(rng, 0.999, 0.5, 0.99, math.nan),
            slope=_sample_with_edge_cases(
                rng, slope, math.nan, math.inf, -math.inf, slopes[0], slopes[0]
            ),
            intercept=0.0,
            iterations=4,
            benchmark_duration_us=rng.randrange(-50, 5000),
            result_at=at(
                rng.choice([0, -175_680, -400_000]) + 5 * rng.randrange(-150, 150)
            ),
        )


def _make_history_exports(rng, commits):
    hashes = [commit["commit_hash"] for commit in commits[:5]] + [
        commit_hash(f"new {i}") for i in range(30)
    ]
    paths = [
        *PATHS[:4],
        "planned.c",
        " spaced ",
        "new/é.c",
        "new/é.c",
        "stray\rreturn",
        "A" * 40,
        "a" * 41,
        "f" * 40,
    ]
    messages = [
        None,
        "",
        'Fix "x"\n\nuse a\\b\n',
        "wide  \x85\x0bspace\x1f",
        "🙂" * 100,
        '" ' * 200 + "late words",
    ]
    epochs = [
        None,
        0,
        1_700_000_000,
        -1,
        253_402_300_799,
        253_402_300_800,
        -(2**62),
        -62_135_510_400,
    ]
    chunks = []
    for chunk_no in rng.sample(range(-2, 40), 9):
        lines = rng.choice([[], ["stray.c", ""]])
        objects = [None]
        for i in rng.choices(range(1, len(hashes)), k=rng.randrange(14)):
            parent = hashes[i - 1]
            edge_case_suffixes = [
                "",
                " ",
                f" {parent} {hashes[0]}",
                f" {parent[:7]}",
                f"  {parent}",
                f" {parent.upper()}",
            ]
            lines += [
                hashes[i]
                + _sample_with_edge_cases(
                    rng, f" {parent}", *edge_case_suffixes, share=0.3
                )
            ]
            lines += rng.choices([*paths, ""], k=rng.randrange(5))
            for _ in range(rng.randrange(3)):
                message = rng.choice(messages)
                epoch = rng.choice(epochs)
                objects.append(
                    dict(commit_hash=hashes[i], message=message, epoch=epoch)
                )
        text = rng.choice(["\n", "\r\n"]).join(lines + rng.choice([[], [""]]))
        chunks.append(
            dict(
                chunk_no=chunk_no,
                log_text=text,
                commit_objects=_sample_with_edge_cases(rng, objects, None, share=0.15),
            )
        )
    return chunks


def _make_runner_feed(rng, commit_ids):
    hosts = [
        HOST_PROFILE,
        None,
        {},
        {**HOST_PROFILE, "cores": None},
        {**HOST_PROFILE, "brand": "Bränd"},
        {**HOST_PROFILE, "arch": "X86_64"},
    ]
    hosts.append(dict(arch="aarch64", os_name="Linux", kernel_version="6.1"))
    edge_case_samples = [
        None,
        [],
        [2.0] * 4,
        [1.0, None, 3.0, 4.0],
        [1.0, math.nan, 3.0, 4.0],
        [math.inf] * 4,
        [1.0],
    ]
    feed = []
    for i in range(700):
        kind = rng.choice(
            ["run"] * 8 + ["build", "build", "cache", "cache", "host", "RUN"]
        )
        minute = 5 * rng.randrange(40)
        message = dict(
            message_key=f"_{rng.choice(EDGE_CASE_TEXTS)}/{i}",
            kind=kind,
            sent_at=at(minute),
            system_config_id=_sample_with_edge_cases(
                rng, rng.choice(SYSTEMS[:2]), None, UNKNOWN_SYSTEM, SYSTEMS[0].upper()
            ),
            commit_id=_sample_with_edge_cases(
                rng,
                rng.choice(
                    [commit_ids[21], *commit_ids[20:45]] if i % 3 else [commit_ids[21]]
                ),
                None,
                -5,
            ),
        )
        if kind == "host":
            message["host"] = rng.choice(hosts)
        elif kind in ("build", "cache"):
            message["executable"] = rng.choice(
                [None, b"", b"a", b"a", b"b", bytes(range(256))]
            )
        else:
            message |= dict(
                benchmark_id=_sample_with_edge_cases(rng, 1, None, 2, 9),
                test_id=_sample_with_edge_cases(
                    rng, rng.randrange(1, 6), None, 99, 8, 14
                ),
                measure_type=_sample_with_edge_cases(
                    rng, "time", None, "cycles", "time "
                ),
                x=_sample_with_edge_cases(
                    rng, [8.0, 1.0, 2.0, 2.0], *edge_case_samples
                ),
                y=_sample_with_edge_cases(
                    rng,
                    [rng.gauss(10 * count, 3) for count in (8, 1, 2, 2)],
                    *edge_case_samples,
                    share=0.15,
                ),
                iterations=_sample_with_edge_cases(rng, 8, None),
                hash_value=_sample_with_edge_cases(rng, 7, None, 8, 9, share=0.4),
                started_at=_sample_with_edge_cases(
                    rng, at(minute - 15), None, at(minute)
                ),
                ended_at=_sample_with_edge_cases(
                    rng, at(minute - rng.choice([1, 10, 11])), None
                ),
            )
        feed += [message] * _sample_with_edge_cases(rng, 1, 2, 3)
    feed += [feed[0]] * 300
    rng.shuffle(feed)
    return feed


def _make_suite_requests(rng):
    requests = []
    for request_id in rng.sample(range(200), 70):
        edge_case_names = [None, "big_add", "shared", f"f{request_id}_0"]
        names = [
            _sample_with_edge_cases(rng, f"f{request_id}_{i}", *edge_case_names)
            for i in range(rng.randrange(3))
        ]
        specs = [
            dict(
                name=name,
                x_label=_sample_with_edge_cases(rng, "a", None, share=0.03),
                y_label=rng.choice([None, "b", ""]),
            )
            for name in names
        ]
        extra_cases = [
            dict(
                function_name=_sample_with_edge_cases(
                    rng, name, None, "big_add", share=0.2
                ),
                x=_sample_with_edge_cases(rng, 7, None),
                y=rng.choice([None, 3]),
            )
            for name in names[:1] * rng.randrange(3)
        ]
        requests.append(
            dict(
                request_id=request_id,
                name=_sample_with_edge_cases(
                    rng,
                    f"suite {request_id}",
                    None,
                    "sums",
                    "SUMS",
                    "idle",
                    "twice",
                    share=0.3,
                ),
                generate_function=_sample_with_edge_cases(
                    rng, "draw_integer", None, share=0.03
                ),
                hash_function=_sample_with_edge_cases(
                    rng, "digest_integer", None, share=0.03
                ),
                max_size=(
                    2**63 - 1
                    if len(requests) == 0
                    else rng.choice([None, -4, 0, 1, 2, 6, 7, 9, 27])
                ),
                watched_paths=_sample_with_edge_cases(
                    rng,
                    rng.choices([PATHS[0], "planned.c", "wish.c"], k=3),
                    None,
                    [],
                    [None],
                    share=0.2,
                ),
                function_specs=_sample_with_edge_cases(rng, specs, None, [None]),
                extra_cases=_sample_with_edge_cases(rng, extra_cases, None, [None]),
            )
        )
    return requests


def _make_release_tags(rng, commits):
    """Build tags that are reassigned, deleted, share a commit, point into a cycle or match another commit's hash."""
    hashes = [commit["commit_hash"] for commit in commits]
    names = [*(f"v{i}" for i in range(10)), "V1", "é", hashes[5]]
    tag_updates = [
        (
            rng.choice(names),
            _sample_with_edge_cases(rng, rng.choice(hashes), None, "abc123"),
        )
        for _ in range(30)
    ]
    tag_updates += [
        ("baseline", DEFAULT_BASELINE),
        ("Baseline", DEFAULT_BASELINE),
        ("loop", hashes[81]),
        ("v0", None),
    ]
    return [
        dict(id=7 * i, name=name, commit_hash=commit)
        for i, (name, commit) in enumerate(tag_updates)
    ]


def _make_comparison_requests(rng, commits, tags):
    refs = [
        None,
        "",
        "v1 ",
        *["baseline"] * 20,
        *(tag["name"] for tag in tags),
        *(c["commit_hash"] for c in commits),
    ]
    pairs = _with_duplicates(
        [("baseline", "baseline"), *(rng.sample(refs, 2) for _ in range(60))]
    )
    return [
        dict(request_id=request_id, base_ref=base, head_ref=head)
        for request_id, (base, head) in enumerate(pairs)
    ]


def _make_result_builds(rng, results):
    digests = [None, *(hashlib.sha512(content).hexdigest() for content in (b"a", b"b"))]
    result_ids = ["unknown", *(row["id"] for row in results if rng.random() < 0.9)]
    return [
        dict(result_id=result_id, executable_hash=rng.choice(digests))
        for result_id in result_ids
    ]
