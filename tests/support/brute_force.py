"""Expected results for each deterministic query, computed row by row in plain Python."""

import gzip
import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.support import plain_json as pj

START_OF_FEBRUARY = 1_706_745_600_000_000
EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, item in pairs:
        groups[key].append(item)
    return dict(groups)


def get_latest_writes(writes, as_of=math.inf):
    return {
        w[:3]: w for w in sorted(writes, key=lambda w: w.version) if w.version <= as_of
    }


def state(writes):
    return {cell: w.value for cell, w in get_latest_writes(writes).items()}


def column(writes, qualifier, as_of=math.inf):
    return {
        cell[0]: w.value
        for cell, w in get_latest_writes(writes, as_of).items()
        if cell[1:] == ("data", qualifier)
    }


def get_data_rows(writes):
    pairs = (
        (key, (q, value))
        for (key, family, q), value in state(writes).items()
        if family == "data"
    )
    return {key: dict(cells) for key, cells in group_by_key(pairs).items()}


def get_record_texts(d, as_of=math.inf):
    return column(d.json_cells, "json", as_of)


def records(d):
    return {
        key: pj.parse_record(text)
        for key, text in get_record_texts(d).items()
        if pj.parse_record(text) is not None
    }


def index_lines_by_hash(d):
    return {pj.md5(r.line): r.line for r in d.feed_lines}


def extract_authors(texts_by_key):
    authors = {
        key: pj.get_string_field(text, "author") for key, text in texts_by_key.items()
    }
    return {key: author for key, author in authors.items() if author is not None}


def extract_string_fields(lines, *names):
    extracted = (
        tuple(pj.get_string_field(line, name) for name in names) for line in lines
    )
    return [values for values in extracted if None not in values]


def flatten_records(texts_by_key):
    return {
        (key, "data", q): value
        for key, text in texts_by_key.items()
        for q, value in pj.flatten(text).items()
    }


def to_cell_rows(cells):
    return [
        (key.hex(), family, qualifier, value)
        for (key, family, qualifier), value in cells.items()
    ]


def routed(cells):
    return [
        ("link" if row[2] == "link" else "info", *row) for row in to_cell_rows(cells)
    ]


def rank_by_count(counts):
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def get_author_link_edges(d):
    return set(extract_string_fields(get_record_texts(d).values(), "author", "link"))


def iter_file_lines(d):
    for file in d.feed_files:
        if not file.file_name.startswith(("_", ".")):
            body = (
                gzip.decompress(file.body)
                if file.file_name.endswith(".gz")
                else file.body
            )
            for line_number, raw in enumerate(
                body.removeprefix(b"\xef\xbb\xbf").splitlines(), 1
            ):
                yield file.file_name, line_number, raw.decode(errors="replace"), raw


def get_latest_puts(d):
    valid = (
        p
        for p in d.cell_puts
        if p.row_key and p.family and p.qualifier and p.value is not None
    )
    return {p[1:4]: p for p in sorted(valid, key=lambda p: (p.put_at, p.put_id))}


def posts(d):
    parsed = (
        (a, pj.utc_time(p))
        for a, p in extract_string_fields(
            index_lines_by_hash(d).values(), "author", "posted"
        )
    )
    return [(author, posted) for author, posted in parsed if posted]


@expected
def read_lines(d):
    return [(line,) for _, _, line, _ in iter_file_lines(d)]


@expected
def validate_files(d):
    for name, line_number, line, raw in iter_file_lines(d):
        if error := "bad_encoding" if line.encode() != raw else pj.parse_error(line):
            yield name, line_number, line, error


@expected
def dedup_by_content(d):
    return [
        (pj.md5(line).hex(), line, n)
        for line, n in Counter(r.line for r in d.feed_lines).items()
    ]


@expected
def key_by_content(d):
    return [(pj.md5(r.line).hex(), "data", "json", r.line) for r in d.feed_lines]


@expected
def import_files(d):
    return {(pj.md5(line).hex(), "data", "json", line) for (line,) in read_lines(d)}


@expected
def import_lines(d):
    return to_cell_rows(
        state(d.json_cells)
        | {(key, "data", "json"): line for key, line in index_lines_by_hash(d).items()}
    )


@expected
def import_new_lines(d):
    return to_cell_rows(
        {(key, "data", "json"): line for key, line in index_lines_by_hash(d).items()}
        | state(d.json_cells)
    )


@expected
def import_by_natural_key(d):
    for natural_key, rows in group_by_key(
        (p, r)
        for r in d.feed_lines
        for p in extract_string_fields([r.line], "author", "link")
    ).items():
        latest = max(rows, key=lambda r: (r.fetched_at, r.file_name, r.byte_offset))
        yield *natural_key, latest.line, latest.fetched_at, len({r.line for r in rows})


@expected
def load_typed_records(d):
    def make_strict_converter(expected_type):
        return lambda v: v if type(v) is expected_type else None

    def to_long(v):
        return v if type(v) is int and -(2**63) <= v < 2**63 else None

    def to_double(v):
        return (
            float(str(v))
            if pj.json_type(v) == "number" and math.isfinite(float(str(v)))
            else None
        )

    def to_string_array(v):
        return v if type(v) is list and all(type(tag) is str for tag in v) else None

    to_string = make_strict_converter(str)
    converters = {
        "id": to_long,
        "author": to_string,
        "link": to_string,
        "title": to_string,
        "score": to_long,
        "rating": to_double,
    }
    converters |= {
        "shared": make_strict_converter(bool),
        "tags": to_string_array,
        "posted": pj.utc_time,
    }
    for key, line in index_lines_by_hash(d).items():
        if extract_string_fields([line], "author", "link"):
            raw_values = [pj.parse_record(line).get(name) for name in converters]
            typed_values = [
                convert(value)
                for convert, value in zip(converters.values(), raw_values)
            ]
            if [v is None for v in raw_values] == [v is None for v in typed_values]:
                yield key.hex(), *typed_values


@expected
def upsert_cells(d):
    return to_cell_rows(
        state(d.flat_cells)
        | {cell: put.value for cell, put in get_latest_puts(d).items()}
    )


@expected
def extract_field(d):
    return [
        (key.hex(), pj.get_string_field(text, "author"), pj.count_error(text))
        for key, text in get_record_texts(d).items()
    ]


@expected
def job_counters(d):
    n = len(get_record_texts(d))
    valid_count = len(extract_authors(get_record_texts(d)))
    return [(n, n, valid_count, n - valid_count)]


@expected
def count_by_field(d):
    return sorted(Counter(extract_authors(get_record_texts(d)).values()).items())


@expected
def write_report(d):
    return [
        (line,)
        for author, n in count_by_field(d)
        for line in f"{author}\t{n}".split("\n")
    ]


@expected
def sharded_count_report(d):
    counts = sorted(
        Counter(extract_string_fields(get_record_texts(d).values(), "link")).items()
    )
    return [(link, n, position) for position, ((link,), n) in enumerate(counts, 1)]


@expected
def count_lines_by_author(d):
    lines_by_author = group_by_key(
        (pj.get_string_field(r.line, "author"), r.line) for r in d.feed_lines
    )
    return [
        (author, len(set(lines)), len(lines))
        for author, lines in lines_by_author.items()
        if author is not None
    ]


@expected
def refresh_author_counts(d):
    previous, current = (
        group_by_key(
            (a, key) for key, a in extract_authors(get_record_texts(d, t)).items()
        )
        for t in (START_OF_FEBRUARY, math.inf)
    )
    for author in previous.keys() | current.keys():
        old_keys = set(previous.get(author, ()))
        new_keys = set(current.get(author, ()))
        yield author, len(old_keys), len(new_keys - old_keys), len(
            old_keys - new_keys
        ), len(new_keys)


@expected
def parse_records(d):
    for key, text in get_record_texts(d).items():
        yield key.hex(), (
            None if pj.parse_error(text) else sorted(pj.parse_record(text))
        ), pj.parse_error(text)


@expected
def valid_rows(d):
    return [
        (key.hex(), text)
        for key, text in get_record_texts(d).items()
        if not pj.flatten_error(text)
    ]


@expected
def rejected_rows(d):
    for job, get_error in {
        "count": pj.count_error,
        "flatten": pj.flatten_error,
        "route_strict": pj.strict_error,
    }.items():
        yield from (
            (job, key.hex(), text, get_error(text))
            for key, text in get_record_texts(d).items()
            if get_error(text)
        )


@expected
def flatten_table(d):
    return to_cell_rows(flatten_records(get_record_texts(d)))


@expected
def route_cells(d):
    return routed(flatten_records(get_record_texts(d)))


@expected
def flatten_into_existing(d):
    return to_cell_rows(state(d.flat_cells) | flatten_records(get_record_texts(d)))


@expected
def flatten_in_place(d):
    return to_cell_rows(state(d.json_cells) | flatten_records(get_record_texts(d)))


@expected
def flatten_and_route(d):
    for route, existing in (("info", d.info_cells), ("link", d.link_cells)):
        updates = {
            c: v
            for c, v in flatten_records(get_record_texts(d)).items()
            if (c[2] == "link") == (route == "link")
        }
        yield from ((route, *row) for row in to_cell_rows(state(existing) | updates))


@expected
def flatten_and_route_strict(d):
    for key, text in get_record_texts(d).items():
        if list(pj.flatten(text)) != ["link"]:
            yield from (
                (*row, not pj.strict_error(text))
                for row in routed(flatten_records({key: text}))
            )


@expected
def route_by_rules(d):
    rules = dict(d.field_routes)
    return [(rules.get(row[2], "info"), *row) for row in flatten_table(d)]


@expected
def incremental_flatten(d):
    previous = flatten_records(get_record_texts(d, START_OF_FEBRUARY))
    current = flatten_records(get_record_texts(d))
    for cell in previous.keys() | current.keys():
        if previous.get(cell) != current.get(cell):
            change_type = (
                "insert"
                if cell not in previous
                else "delete" if cell not in current else "update"
            )
            yield cell[0].hex(), cell[2], change_type, previous.get(cell), current.get(
                cell
            )


@expected
def flatten_nested(d):
    return [
        (key.hex(), *leaf)
        for key, record in records(d).items()
        if record
        for leaf in pj.iter_leaves(record)
    ]


@expected
def run_jobs_by_name(d):
    table = index_lines_by_hash(d)
    n = len(table)
    authors = extract_authors(table)
    cell_count = len(flatten_records(table))
    valid_count = sum(not pj.flatten_error(line) for line in table.values())
    return [
        ("import", len(d.feed_lines), None, None, None, None, n),
        (
            "count",
            None,
            n,
            n,
            len(authors),
            n - len(authors),
            len(set(authors.values())),
        ),
        ("flatten", None, n, n, valid_count, n - valid_count, cell_count),
        ("route", None, n, n, valid_count, n - valid_count, cell_count),
    ]


@expected
def scan_column(d):
    return [
        (w.row_key.hex(), w.value, w.version)
        for w in get_latest_writes(d.json_cells).values()
        if w[1:3] == ("data", "json")
    ]


@expected
def select_rows_by_cells(d):
    rows = get_data_rows(d.flat_cells)
    keys = {
        key
        for key, row in rows.items()
        if row.get("shared") == "true" and "link" in row and "note" not in row
    }
    return to_cell_rows(
        {cell: value for cell, value in state(d.flat_cells).items() if cell[0] in keys}
    )


@expected
def assign_key_ranges(d):
    for key, value in column(d.flat_cells, "score").items():
        score = int(value) if re.fullmatch(r"-?[0-9]{1,18}", value) else None
        range_index = min(score // 10, 9) if score in range(101) else None
        yield key.hex(), score, *(
            (None,) * 3
            if range_index is None
            else (range_index, range_index * 10, range_index * 10 + 10)
        )


@expected
def split_table_by_key_range(d):
    def get_range_index(key):
        return min(int.from_bytes(key[:4].ljust(4, b"\0")) // 429496729, 9)

    ranges = group_by_key(
        (get_range_index(cell[0]), (cell[0].hex(), value))
        for cell, value in state(d.json_cells).items()
    )
    for range_index in range(10):
        cells = ranges.get(range_index, [])
        keys = {key for key, _ in cells}
        size_bytes = sum(len(value.encode()) for _, value in cells)
        yield range_index, len(keys), len(cells), size_bytes, min(
            keys, default=None
        ), max(keys, default=None)


@expected
def compact_table(d):
    return [(w.row_key.hex(), *w[1:]) for w in get_latest_writes(d.flat_cells).values()]


@expected
def snapshot_as_of(d):
    return [
        (w.row_key.hex(), *w[1:])
        for w in get_latest_writes(d.json_cells, START_OF_FEBRUARY).values()
    ]


@expected
def cell_history(d):
    for (key, *column_key), writes in group_by_key(
        (w[:3], w) for w in set(d.flat_cells)
    ).items():
        runs = [
            list(run)
            for _, run in groupby(
                sorted(writes, key=lambda w: w.version), lambda w: w.value
            )
        ]
        for run, valid_to in zip(runs, [run[0].version for run in runs[1:]] + [None]):
            yield key.hex(), *column_key, run[0].value, run[0].version, valid_to, len(
                run
            )


@expected
def build_author_index(d):
    index = group_by_key(
        (pj.get_string_field(text, "author"), (key, version))
        for key, text, version in scan_column(d)
    )
    index.pop(None, None)
    return [
        (a, rank, *entry)
        for a, entries in index.items()
        for rank, entry in enumerate(rank_by_count(dict(entries)), 1)
    ]


@expected
def rejoin_info_link(d):
    info = get_data_rows(d.info_cells)
    link = get_data_rows(d.link_cells)
    for key in info.keys() | link.keys():
        remaining_fields = dict(info.get(key, {}))
        selected_values = [
            remaining_fields.pop(name, None) for name in ("author", "title", "posted")
        ]
        yield key.hex(), *selected_values, link.get(key, {}).get("link"), sorted(
            remaining_fields
        )


@expected
def replay_null_rejects(d):
    for key, record in records(d).items():
        if None in record.values():
            yield from (
                (key.hex(), "data", q, pj.format_cell_value(v))
                for q, v in record.items()
                if v is not None
            )


@expected
def repair_escaped_cells(d):
    for *cell, value in to_cell_rows(state(d.flat_cells)):
        raw, escape_count = re.subn(
            rb"\\x([0-9A-F]{2})", lambda m: bytes([int(m[1], 16)]), value.encode()
        )
        is_printable = all(" " <= character <= "~" for character in value)
        if (
            is_printable
            and 0 < escape_count == value.count("\\")
            and raw.decode(errors="ignore").encode() == raw
        ):
            yield *cell, value, raw.decode()


@expected
def roll_back_table(d):
    return to_cell_rows(
        state(w for w in d.flat_cells if w.version <= START_OF_FEBRUARY)
    )


@expected
def drop_equivalent_records(d):
    duplicates = {
        (key, "data", "json")
        for key, canonical_key, _ in equivalent_records(d)
        if key != canonical_key
    }
    return [
        row for row in to_cell_rows(state(d.json_cells)) if row[:3] not in duplicates
    ]


@expected
def move_misrouted_cells(d):
    candidates = defaultdict(list)
    for source_route, writes in (("info", d.info_cells), ("link", d.link_cells)):
        for w in get_latest_writes(writes).values():
            route = (
                source_route
                if w.family != "data"
                else "link" if w.qualifier == "link" else "info"
            )
            candidates[route, w.row_key.hex(), w.family, w.qualifier].append(
                (w.version, route == source_route, w.value)
            )
    return [(*cell, max(values)[2]) for cell, values in candidates.items()]


@expected
def column_storage_stats(d):
    for name in ("json_cells", "flat_cells", "info_cells", "link_cells"):
        for column_key, writes in group_by_key(
            (w[1:3], w) for w in set(getattr(d, name))
        ).items():
            current_bytes = sum(len(value.encode()) for value in state(writes).values())
            outdated_bytes = sum(len(w.value.encode()) for w in writes) - current_bytes
            version_counts = Counter(w.row_key for w in writes)
            yield name, *column_key, len(version_counts), len(
                writes
            ), current_bytes, outdated_bytes, max(version_counts.values())


@expected
def audit_content_keys(d):
    current = get_record_texts(d)
    ever_valid_keys = {
        w.row_key for w in d.json_cells if w[:3] == (pj.md5(w.value), "data", "json")
    }
    for key, text in current.items():
        if key != pj.md5(text):
            yield key.hex(), pj.md5(text).hex(), key in ever_valid_keys, current.get(
                pj.md5(text)
            ) == text


@expected
def reconcile_flat_table(d):
    source = get_record_texts(d)
    target = get_data_rows(d.flat_cells)
    for key in source.keys() | target.keys():
        expected_cells = pj.flatten(source.get(key, ""))
        actual_cells = target.get(key, {})
        checks = {
            "orphan": key not in source,
            "rejected": not expected_cells,
            "not_flattened": not actual_cells,
            "in_step": expected_cells == actual_cells,
        }
        status = next((name for name, applies in checks.items() if applies), "stale")
        equal_count = len(expected_cells.items() & actual_cells.items())
        common_count = len(expected_cells.keys() & actual_cells.keys())
        if expected_cells or actual_cells:
            yield key.hex(), status, equal_count, common_count - equal_count, len(
                expected_cells
            ) - common_count, len(actual_cells) - common_count


@expected
def audit_routed_tables(d):
    info = get_data_rows(d.info_cells)
    link = get_data_rows(d.link_cells)
    for key in info.keys() | link.keys():
        info_qualifiers = set(info.get(key, ()))
        link_qualifiers = set(link.get(key, ()))
        violations = {
            "no_link": len(info_qualifiers - {"link"})
            * ("link" not in link_qualifiers),
            "no_info": int(
                "link" in link_qualifiers and not info_qualifiers - {"link"}
            ),
            "link_in_info": int("link" in info_qualifiers),
            "info_in_link": len(link_qualifiers - {"link"}),
        }
        yield from (
            (key.hex(), violation, n) for violation, n in violations.items() if n
        )


@expected
def diff_cell_tables(d):
    flat_cells = state(d.flat_cells)
    routed_cells = state(
        [w for w in d.info_cells if w[2] != "link"]
        + [w for w in d.link_cells if w[2] == "link"]
    )
    for cell in flat_cells.keys() | routed_cells.keys():
        if flat_cells.get(cell) != routed_cells.get(cell):
            difference = (
                "flat_only"
                if cell not in routed_cells
                else "routed_only" if cell not in flat_cells else "changed"
            )
            yield cell[0].hex(), *cell[1:], difference, flat_cells.get(
                cell
            ), routed_cells.get(cell)


@expected
def file_import_audit(d):
    stored = get_record_texts(d)
    seen = set()
    status_counts = defaultdict(Counter)
    for r in sorted(
        set(d.feed_lines), key=lambda r: (r.fetched_at, r.file_name, r.byte_offset)
    ):
        status_counts[r.file_name][
            (
                "stored"
                if pj.md5(r.line) in stored
                else "repeated" if r.line in seen else "new"
            )
        ] += 1
        seen.add(r.line)
    return [
        (name, n.total(), n["stored"], n["new"], n["repeated"])
        for name, n in status_counts.items()
    ]


@expected
def repeated_lines(d):
    for line, rows in group_by_key((r.line, r) for r in set(d.feed_lines)).items():
        files, _, _, sources, times = map(set, zip(*rows))
        if len(rows) > 1:
            yield pj.md5(line).hex(), line, len(rows), len(files), len(
                sources - {None}
            ), min(times), max(times)


@expected
def source_overlap(d):
    line_sets = {
        s: set(lines)
        for s, lines in group_by_key((r.source, r.line) for r in d.feed_lines).items()
        if s is not None
    }
    for a, b in combinations(sorted(line_sets), 2):
        if common_count := len(line_sets[a] & line_sets[b]):
            yield a, b, len(line_sets[a]), len(
                line_sets[b]
            ), common_count, common_count / min(len(line_sets[a]), len(line_sets[b]))


@expected
def equivalent_records(d):
    groups = group_by_key(
        (pj.identity(record), key.hex()) for key, record in records(d).items()
    ).values()
    return [
        (key, min(keys), len(keys)) for keys in groups for key in keys if len(keys) > 1
    ]


@expected
def import_quality_rollup(d):
    def get_grouping_keys(source, day):
        return (
            ("source_day", source, day),
            ("source", source, None),
            ("day", None, day),
            ("total", None, None),
        )

    groups = group_by_key(
        (key, r.line)
        for r in set(d.feed_lines)
        for key in get_grouping_keys(r.source, r.fetched_at.date())
    )
    for key, lines in groups.items():
        parsed, countable, flattenable = (
            sum(not get_error(line) for line in lines)
            for get_error in (pj.parse_error, pj.count_error, pj.flatten_error)
        )
        yield *key, len(lines), len(set(lines)), len(
            lines
        ) - parsed, countable, flattenable


@expected
def field_profile(d):
    parsed_records = records(d).values()
    for field, types in group_by_key(
        (k, pj.json_type(v)) for record in parsed_records for k, v in record.items()
    ).items():
        counts = map(
            types.count, ("string", "number", "boolean", "null", "array", "object")
        )
        yield field, len(types), len(types) / len(parsed_records), *counts


@expected
def record_shapes(d):
    groups = group_by_key(
        (tuple(sorted(record)), key.hex()) for key, record in records(d).items()
    )
    return [
        (min(row_keys), key_set, len(row_keys)) for key_set, row_keys in groups.items()
    ]


@expected
def schema_drift(d):
    valid_lines = [
        r
        for r in d.feed_lines
        if r.source is not None and pj.parse_record(r.line) is not None
    ]
    date_ranges = {
        s: (min(days), max(days))
        for s, days in group_by_key(
            (r.source, r.fetched_at.date()) for r in valid_lines
        ).items()
    }
    groups = group_by_key(
        ((r.source, k, pj.json_type(v)), r)
        for r in valid_lines
        for k, v in pj.parse_record(r.line).items()
    )
    for group, rows in groups.items():
        first_seen = min(r.fetched_at for r in rows).date()
        last_seen = max(r.fetched_at for r in rows).date()
        source_start, source_end = date_ranges[group[0]]
        if (first_seen, last_seen) != (source_start, source_end):
            yield *group, first_seen, last_seen, len(
                {r.line for r in rows}
            ), source_start < first_seen, source_end > last_seen


@expected
def top_values_per_field(d):
    for qualifier, values in group_by_key(
        cell for row in get_data_rows(d.flat_cells).values() for cell in row.items()
    ).items():
        yield from (
            (qualifier, rank, *entry, len(values))
            for rank, entry in enumerate(rank_by_count(Counter(values))[:5], 1)
        )


@expected
def top_authors(d):
    counts = Counter(dict(count_by_field(d)))
    running_total = 0
    for rank, (author, n) in enumerate(rank_by_count(counts)[:100], 1):
        running_total += n
        yield rank, author, n, n / counts.total(), running_total / counts.total()


@expected
def author_name_variants(d):
    groups = group_by_key(
        (unicodedata.normalize("NFC", a.strip(" \t\r\n").lower()), (a, n))
        for a, n in count_by_field(d)
    )
    for normalized_name, variants in groups.items():
        if len(variants) > 1:
            yield from (
                (
                    a,
                    normalized_name,
                    n,
                    sum(dict(variants).values()),
                    rank_by_count(dict(variants))[0][0],
                )
                for a, n in variants
            )


@expected
def author_profile(d):
    links = column(d.link_cells, "link")
    for author, author_links in group_by_key(
        (a, links.get(key)) for key, a in column(d.info_cells, "author").items()
    ).items():
        counts = rank_by_count(
            Counter(link for link in author_links if link is not None)
        )
        yield author, len(author_links), author_links.count(None), len(counts), *(
            counts[0] if counts else (None, 0)
        )


@expected
def count_by_link_host(d):
    def extract_host(link):
        match = re.match(r"[A-Za-z]+://([^/?#]*)", link)
        name = re.sub(r":[0-9]*\Z", "", match[1].rpartition("@")[2]) if match else ""
        return name.encode().lower().decode() or None

    links_by_host = group_by_key(
        (extract_host(link), link) for link in column(d.link_cells, "link").values()
    )
    return [
        (name, len(links), len(set(links))) for name, links in links_by_host.items()
    ]


@expected
def count_by_array_field(d):
    tagged_records = (r for r in records(d).values() if type(r.get("tags")) is list)
    authors_by_tag = group_by_key(
        (tag, r.get("author"))
        for r in tagged_records
        for tag in {t for t in r["tags"] if type(t) is str}
    )
    return [
        (tag, len(authors), len({a for a in authors if type(a) is str}))
        for tag, authors in authors_by_tag.items()
    ]


@expected
def top_links_per_day(d):
    parsed = (
        (pj.utc_time(p), link, a)
        for a, link, p in extract_string_fields(
            get_record_texts(d).values(), "author", "link", "posted"
        )
    )
    for day, pairs in group_by_key(
        (time.date(), (link, a)) for time, link, a in parsed if time
    ).items():
        ranked = sorted(
            (-len(set(authors)), -len(authors), link)
            for link, authors in group_by_key(pairs).items()
        )
        yield from (
            (day, rank, link, -a, -n)
            for rank, (a, n, link) in enumerate(ranked[:10], 1)
        )


def find_similar_pairs(edges, min_similarity=0.25, min_common=2):
    link_sets = {author: set(links) for author, links in group_by_key(edges).items()}
    for a, b in combinations(sorted(link_sets), 2):
        common_count = len(link_sets[a] & link_sets[b])
        if (
            common_count >= min_common
            and common_count / len(link_sets[a] | link_sets[b]) >= min_similarity
        ):
            yield a, b, common_count, common_count / len(link_sets[a] | link_sets[b])


@expected
def similar_authors(d):
    return find_similar_pairs(get_author_link_edges(d))


def build_adjacency_list(edges):
    directed_edges = [(("author", a), ("link", link)) for a, link in edges]
    return group_by_key(directed_edges + [edge[::-1] for edge in directed_edges])


def find_connected_components(edges):
    unvisited = build_adjacency_list(edges)
    while unvisited:
        component = set()
        stack = [next(iter(unvisited))]
        while stack:
            component.add(node := stack.pop())
            stack += unvisited.pop(node, [])
        authors = sorted(name for node_type, name in component if node_type == "author")
        yield from (
            (name, authors[0], len(authors), len(component) - len(authors))
            for name in authors
        )


@expected
def author_link_components(d):
    return find_connected_components(get_author_link_edges(d))


def page_rank(edges, iterations=20):
    graph = build_adjacency_list(edges)
    scores = {node: 1 / len(graph) for node in graph}
    for _ in range(iterations):
        scores = {
            n: 0.15 / len(graph)
            + 0.85 * sum(scores[m] / len(graph[m]) for m in graph[n])
            for n in graph
        }
    return [(*node, len(graph[node]), score) for node, score in scores.items()]


@expected
def rank_authors_and_links(d):
    return page_rank(get_author_link_edges(d))


@expected
def stream_import_lines(d):
    return set(key_by_content(d))


@expected
def stream_flatten_and_route(d):
    return routed(flatten_records(index_lines_by_hash(d)))


@expected
def stream_upsert_cells(d):
    return [
        (p.row_key.hex(), p.family, p.qualifier, p.value, p.put_at, p.put_id)
        for p in get_latest_puts(d).values()
    ]


@expected
def stream_hourly_counters(d):
    def get_grouping_key(r):
        return r.fetched_at.replace(minute=0, second=0, microsecond=0), r.source

    for group, errors in group_by_key(
        (get_grouping_key(r), pj.flatten_error(r.line)) for r in d.feed_lines
    ).items():
        yield *group, len(errors), *map(
            errors.count,
            (None, "malformed", "not_object", "empty_object", "null_value"),
        )


@expected
def stream_author_daily_counts(d):
    return [
        (*group, n)
        for group, n in Counter(
            (posted.date(), author) for author, posted in posts(d)
        ).items()
    ]


@expected
def stream_author_sessions(d):
    for author, times in group_by_key(posts(d)).items():
        sessions = []
        for time in sorted(times):
            if not sessions or (time - sessions[-1][-1]).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append(time)
        yield from (
            (author, session[0], session[-1], len(session)) for session in sessions
        )


@expected
def stream_rejoin_info_link(d):
    links = group_by_key(
        (w.row_key, (w.version, w.value))
        for w in set(d.link_cells)
        if w[1:3] == ("data", "link")
    )
    for w in set(d.info_cells):
        if w[1:3] == ("data", "author"):
            matches = [
                link
                for link in links.get(w.row_key, [])
                if 0 <= link[0] - w.version <= 60_000_000
            ]
            yield from (
                (w.row_key.hex(), w.version, w.value, *link)
                for link in matches or [(None, None)]
            )


EXPECTED.update(
    count_by_key=count_by_field,
    sort_by_key=count_by_field,
    stream_count_by_field=count_by_field,
    flatten_fields=flatten_table,
    write_routes=route_cells,
)


CELL_TABLES = ("json_cells", "flat_cells", "info_cells", "link_cells")


@expected
def erase_authors(d):
    row_authors = [
        (w.row_key, pj.get_string_field(w.value, "author"))
        for w in d.json_cells
        if w[1:3] == ("data", "json")
    ]
    row_authors += [
        (w.row_key, w.value)
        for t in CELL_TABLES[1:]
        for w in getattr(d, t)
        if w[1:3] == ("data", "author")
    ]
    erased_keys = {
        key for key, author in row_authors if author in ("nabol_relay", "fenuth_desk")
    }
    retained_writes = (
        (table, w)
        for table in CELL_TABLES
        for w in set(getattr(d, table))
        if w.row_key not in erased_keys
    )
    return [
        (table, w.row_key.hex(), w.family, w.qualifier, w.version, w.value)
        for table, w in retained_writes
    ]


@expected
def rekey_tables(d):
    new_keys = {key: pj.md5(text) for key, text in get_record_texts(d).items()}
    for table in CELL_TABLES:
        rekeyed = (
            ((new_keys.get(w.row_key, w.row_key), *w[1:3]), w)
            for w in get_latest_writes(getattr(d, table)).values()
        )
        for (key, *column_key), candidates in group_by_key(rekeyed).items():
            latest = min(candidates, key=lambda w: (-w.version, w.row_key))
            yield table, key.hex(), latest.row_key.hex(), *column_key, latest.version, latest.value


@expected
def run_jobs_on_named_tables(d):
    imported = {
        (key, "data", "json"): line for key, line in index_lines_by_hash(d).items()
    }
    flat = flatten_records(get_record_texts(d) | index_lines_by_hash(d))
    info, link = (
        {cell: v for cell, v in flat.items() if (cell[2] == "link") == is_link}
        for is_link in (False, True)
    )
    for table, updates in zip(CELL_TABLES, (imported, flat, info, link)):
        yield from (
            (table.removesuffix("_cells"), *row)
            for row in to_cell_rows(state(getattr(d, table)) | updates)
        )
