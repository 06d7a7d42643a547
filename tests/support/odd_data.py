"""A small dataset of edge cases. All data, including the corrupted text, is synthetic."""

import gzip
import json
import random
from datetime import datetime, timedelta

from tests.support.brute_force import START_OF_FEBRUARY
from tests.support.plain_json import flatten, md5

MALFORMED_JSON = [
    "",
    " \t",
    "<html>",
    '{"author":"ann"',
    '{"author":"ann","link":"l"} x',
    '{"author":"ann"}{"author":"bo"}',
    '{"author":"ann"},{"author":"bo"}',
    '{"author":"ann"}] x',
    '{"author":"ann"},{"end":""}]}',
    '1,{"end":""}]}',
    '{"author":"ann"},',
    "{'author':'ann'}",
    '{"author":"ann",}',
    '{"author":"ann","n":[1,,2]}',
    '{"author":"ann","n":NaN}',
    '{"author":"ann","n":007}',
    '{"author":"ann","n":1.}',
    '{"author":"ann","title":"a\tb"}',
    r'{"author":"ann","title":"\x41"}',
    r'{"author":"ann","title":"\\\uабвг"}',
    '\ufeff{"author":"ann"}',
    '{author:"ann"}',
    '{"author":"ann"} // note',
    "[1,2",
    "1 2",
    "nul",
]
NON_OBJECT_JSON = [
    '[{"author":"ann"}]',
    "[]",
    "null",
    " 7 ",
    "true",
    '""',
    r'"{\"author\":\"ann\"}"',
    "-1.5e3",
]
EDGE_CASE_RECORDS = [
    "{}",
    " { } ",
    '{"author":"ann","link":"http://e.test/1","title":"A"}',
    '{"author": "ann", "link": "http:\\/\\/e.test\\/1", "title": "\\u0041"}',
    '\t{"title":"A","link":"http://e.test/1","author":"ann"}\r\n',
    '{"author":"","link":""}',
    '{"author":" ","link":"ann"}',
    '{"author":"7","link":"l"}',
    '{"author":7,"link":"l"}',
    '{"author":["ann"],"link":{"a":1,"a":2}}',
    '{"author":null,"link":"l"}',
    '{"author":null}',
    '{"author":"null","link":"l","title":null,"tags":[null,"x"]}',
    '{"author":"cy"}',
    r'{"author":"nabol\u005frelay","link":"l"}',
    '{"link":"l"}',
    '{"link":"x","link":"l"}',
    '{"author":"x","author":"cy","link":"l"}',
    '{"author":null,"link":"l","author":"cy"}',
    '{"author":"cy","link":"l","author":null}',
    r'{"\u0061uthor":"cy","Author":"no","Link":"L","link":"l","a.b":{"z":null}}',
    '{" author":"no","author ":"no","end":"","items":[],"damage":"x"}',
    '{"":"","json":"{\\"inner\\":1}","a/b~c":{"~/":[[],{}]},"`k`":1,"ns:ref":true}',
    r'{"author":"a\"b\\","link":"\\\" \u0022 \" x","list":["\\","\" ","\u0022 "," y",{" k\"":" "}]}',
    r'{"author":"tab\tline\nend","link":"l","note":["\b\f\n\r\t\/\u2028"],"line":"a\u2028b\u0085"}',
    r'{"author":"😀","link":"l","tags":["😀","\ud83d\ude00","\\uD83D\\uDE00","1E5"],"k":{"😀":2e23}}',
    '{"author":"\uff5e","link":"l"}',
    '{"author":"Zo\u00eb","link":"l"}',
    '{"author":"ZOE\u0308 ","link":"l"}',
    r'{"author":"\\uабвг"}',
    '{"author":"ΟΔΟΣ"}',
    '{"author":"οδος"}',
    '{"author":"İz"}',
    '{"author":"i\u0307z"}',
    '{"n":[1.50,1e3,1E7,9999999.0,0.001,0.00025,-0.0,2.82879384806159E17],"big":123456789012345678901234567890}',
    '{"a":1.50,"b":2e3,"c":12345678.9,"d":2.5e-4,"e":2e23,"f":-1e-7,"g":"1.50","h":false}',
    '{"n":3,"deep":{"x":1,"y":[1.50,100,0]}}',
    '{"deep":{"y":[1.5,1e2,-0.0],"x":0,"x":1.0},"n":3.0}',
    '{"n":"3","deep":{"x":1,"y":[1.50,100,0]}}',
    '{"n":3,"deep":{"x":true,"y":[1.50,100,0]}}',
    '{"n":0.10000000000000000001}',
    '{"n":0.1}',
    '{"author":"deep","link":"l","tree":' + '{"a":[' * 30 + "1" + "]}" * 30 + "}",
    json.dumps({"author": "wide", "link": "l"} | {f"k{i}": i for i in range(120)}),
    '{"author":"ann","tags":["x","x","",7,"7",["y"],{"x":1}]}',
    '{"tags":["x","only"]}',
    r'{"author":"bo","tags":"[\"x\"]"}',
]
TYPED_VALUES = {
    "id": [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1.0",
        "1e2",
        '"1"',
        "null",
    ],
    "rating": [
        "4",
        "1.50",
        "1" + "0" * 400,
        '"1.5"',
        "true",
        "123456789012345678901234567890",
    ],
    "shared": ["true", '"true"', "1"],
    "title": ['""', "5"],
    "tags": ["[]", '["b","a"]', '["a",1]', '["a",null]', '"a"'],
    "posted": [
        '"2024-03-10T02:30:00Z"',
        '"2024-02-29T23:59:59Z"',
        '"2024-02-30T10:00:00Z"',
        '"2024-03-01T24:00:00Z"',
        '"2024-03-01T23:59:60Z"',
        '"2024-03-01T10:00:00"',
        '"2024-03-01T10:00:00Z\\n"',
        '"2024-3-1T10:00:00Z"',
        '"0000-01-01T00:00:00Z"',
        '"1582-10-10T00:00:00Z"',
        '"1969-12-31T23:40:00Z"',
        '"1970-01-01T00:20:00Z"',
        '"2099-01-01T00:00:00Z"',
    ],
}
LINKS = [
    "http://e.test/1",
    "HTTPS://u:p@x@WWW.É.Test:8080/a@b",
    "ftp://e.test:?q",
    "http://e.test#a/b",
    "http://e.test:80\n",
    "http://[::1]:80",
    "file:///tmp",
    " http://e.test",
    "git+ssh://e.test",
    "",
]
EDITED_FIELD_VALUES = {
    "score": [
        "0",
        "9",
        "10",
        "100",
        "101",
        "-1",
        "-0",
        "007",
        " 5",
        "5\n",
        "+5",
        "1.0",
        "",
        "9" * 18,
        "9" * 19,
        "٣",
    ],
    "shared": ["true", "true", "true", "True", "true ", ""],
    "note": ["", "x"],
    "title": [
        r"caf\xC3\xA9",
        r"\x5Cx41",
        r"\xC3",
        r"\xc3\xa9",
        r"\xC3\xA9\n",
        r"é\xC3\xA9",
        r"100% +\x0A",
        r"\xED\xA0\x80",
    ],
    "link": LINKS,
    "Link": ["L"],
    "author": ["ann", "Ann", "", "bo"],
    "": ["", "nameless"],
    "row_key": ["taken"],
}
# Start of the daylight saving time gap in New York, when clocks jump from 02:00 to 03:00.
BASE_TIMESTAMP = datetime(2024, 3, 10, 2)


def posts(rng, count):
    """Yield valid records with a hot author and link, dense clusters, a long chain and closely spaced timestamps."""
    edges = [("hot", f"http://hot.test/{i}") for i in range(count // 3)]
    edges += [
        (f"chain{(7 * i) % 23:02}", f"http://chain.test/{i + step}")
        for i in range(23)
        for step in (0, 1)
    ]
    for _ in range(count):
        cluster = rng.randrange(4)
        link = rng.choice(
            ["http://all.test/", *(f"http://c{cluster}.test/{i}" for i in range(5))]
        )
        edges.append((f"user{cluster}{rng.randrange(5)}", link))
    for record_id, (author, link) in enumerate(edges):
        posted = BASE_TIMESTAMP + timedelta(
            seconds=1800 * rng.randrange(-9, 9) + rng.choice([0, 0, 1, 900])
        )
        yield json.dumps(
            {
                "id": record_id,
                "author": author,
                "link": link,
                "posted": f"{posted.isoformat()}Z",
            }
        )


def tables(seed=0):
    rng = random.Random(seed)
    typed_lines = [
        f'{{"author":"ty","link":"l","{name}":{v}}}'
        for name, values in TYPED_VALUES.items()
        for v in values
    ]
    lines = (
        MALFORMED_JSON
        + NON_OBJECT_JSON
        + EDGE_CASE_RECORDS
        + typed_lines
        + list(posts(rng, 120))
    )
    keys = [md5(line) for line in lines] + [
        b"",
        b"\x00",
        b"\x80",
        b"\xff\xff\xff\xff",
        b"\x19\x99\x99",
        b"hand",
    ]
    return {
        "feed_lines": _generate_feed_lines(rng, lines),
        "feed_files": _generate_feed_files(lines),
        "json_cells": _generate_json_cells(rng, lines, keys),
        "flat_cells": _generate_field_cells(rng, lines, keys, lambda qualifier: True),
        "info_cells": _generate_field_cells(
            rng, lines, keys, lambda qualifier: qualifier != "link"
        ),
        "link_cells": _generate_field_cells(
            rng, lines, keys, lambda qualifier: qualifier == "link"
        ),
        "cell_puts": _generate_cell_puts(rng, keys),
        "field_routes": [
            ("link", "link"),
            ("author", "people"),
            ("Author", "People"),
            ("a.b", "../é = 50%"),
            ("a", "007"),
            ("", ""),
            ("title", "_hidden"),
            ("tags", "__HIVE_DEFAULT_PARTITION__"),
            ("nowhere", "unused"),
        ],
    }


def _with_duplicates(rng, rows):
    rows = list(rows)
    rows += rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_feed_lines(rng, lines):
    sources = ["a", "b", "B", "é", "", None]
    times = [
        BASE_TIMESTAMP + timedelta(days=days, minutes=minutes)
        for days in (-9, -1, 0, 6, 7)
        for minutes in (0, 59)
    ]
    files = [
        (f"{rng.choice('fFé')}{i}", rng.choice(sources), rng.choice(times))
        for i in range(40)
    ]
    # Rows from the same file can have different sources and fetch times.
    files += [
        (name, rng.choice(sources), rng.choice(times)) for name, _, _ in files[:10]
    ]
    feed_lines = (
        lines
        + rng.choices(lines, k=150)
        + [""] * 40
        + [f'{{"new":{i % 20}}}' for i in range(30)]
    )
    file_assignments = (
        (rng.choice(files), offset, line) for offset, line in enumerate(feed_lines)
    )
    return _with_duplicates(
        rng,
        (
            (name, offset, line, source, fetched_at)
            for (name, source, fetched_at), offset, line in file_assignments
        ),
    )


def _generate_feed_files(lines):
    bodies = {
        "all.txt": "\n".join(lines).encode(),
        "endings.txt": b"\xef\xbb\xbf{}\r\nb\rc\n\n\r\r\na\n\xef\xbb\xbf{}\nlast",
        "invalid.txt": b'\xff\xfex\n{"a":"\xe9"}\n\xed\xa0\x80\n\xf0\x9f\x98\n{"a":"\xef\xbf\xbd"}\n',
        "inside.txt": '{"a":"x\u2028y\x85z"}\n\x0b\x0c\x1c\n'.encode(),
        "two members.txt.gz": gzip.compress(b"\xef\xbb\xbf{}\nfirst ha")
        + gzip.compress(b"lf\r\n[]\n"),
        "50% a+b=c:[é]*{x}.txt": b"odd name\n",
        "busy._COPYING_": b"still a file\n",
        "plain.bz2": b"not packed\n",
        "empty.txt": b"",
        "empty.gz": gzip.compress(b""),
        "mark.txt": b"\xef\xbb\xbf",
        "mark and blank.txt": b"\xef\xbb\xbf\n",
        "_hidden=1.txt": b"hidden\n",
        ".hidden.gz": b"hidden and damaged",
    }
    return [(name, BASE_TIMESTAMP, body) for name, body in bodies.items()]


def _random_version(rng):
    return (
        START_OF_FEBRUARY
        + rng.choice([-(10**12), -1, 0, 1, 10**12, 10**17])
        + rng.choice([0, 0, 60_000_000])
    )


def _generate_json_cells(rng, lines, keys):
    writes = {(md5(line), "data", "json", _random_version(rng)): line for line in lines}
    for i in range(120):
        key = rng.choice([md5(str(i % 30)), rng.choice(keys[-60:])])
        writes[key, "data", "json", _random_version(rng)] = rng.choice(lines)
    columns = [
        ("data", "json"),
        ("Data", "json"),
        ("data", "JSON"),
        ("data", "author"),
        ("", ""),
    ]
    for key in keys[-6:] + rng.sample(keys, 20):
        family, qualifier = rng.choice(columns)
        writes[key, family, qualifier, rng.choice([-5, 0, 10**18])] = (
            '{"author":"other","link":"l"}'
        )
    writes |= {(md5(""), "data", "json", version): "" for version in range(60)}
    return _with_duplicates(
        rng, ((*cell, value, version) for (*cell, version), value in writes.items())
    )


def _generate_field_cells(rng, lines, keys, qualifier_filter):
    writes = {}
    for line in rng.sample(lines, len(lines) * 3 // 4):
        version = _random_version(rng)
        writes |= {
            (md5(line), "data", q, version): value
            for q, value in flatten(line).items()
            if qualifier_filter(q)
        }
    for key in keys[-40:] + rng.sample(keys, 40):
        for qualifier in rng.sample(sorted(EDITED_FIELD_VALUES), 4):
            writes[
                key,
                rng.choice(["data"] * 5 + ["meta"]),
                qualifier,
                _random_version(rng),
            ] = rng.choice(EDITED_FIELD_VALUES[qualifier])
    for qualifier in filter(qualifier_filter, ("author", "link")):
        for _ in range(70):
            version = rng.randrange(-60, 60) * 2_500_000
            writes[b"busy", "data", qualifier, version] = rng.choice("aab")
    return _with_duplicates(
        rng, ((*cell, value, version) for (*cell, version), value in writes.items())
    )


def _generate_cell_puts(rng, keys):
    puts = [
        (
            put_id,
            rng.choice([None, b"new", *keys[-8:]]),
            rng.choice(["data", "data", "data", "Data", "", None]),
            rng.choice(["score", "score", "note", " ", "", None]),
            rng.choice(["1", "2", "3", "", None]),
            BASE_TIMESTAMP + timedelta(minutes=30 * rng.randrange(4)),
        )
        for put_id in range(-20, 300)
    ]
    return _with_duplicates(rng, puts)
