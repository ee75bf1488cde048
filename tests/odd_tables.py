"""Small, seeded input tables with far more edge cases and malformed values than real data.

All names, addresses, phone numbers and malformed strings are synthetic test data.
"""

import json
from pathlib import Path
from random import Random

from tests.helpers import noon_plus, append_input_files

TEXTS = [
    *(
        "",
        " ",
        "N/A",
        "n/a",
        "NA",
        "null",
        "\xa0padded\t",
        "O'Neil",
        'say "hi"',
        "both ' and \"",
        "back\\slash\\",
    ),
    *(
        "line\nbreak",
        "cr\r\nlf",
        "lone\rcr",
        "Zoë",
        "😀 face",
        "zero\u200bwidth",
        "bell\a",
    ),
    *("a, b; c", "#1", "\ufeffbom"),
]
NAMES = ["Oak", " Oak\xa0", "Oak Annex", "oak", 'The "Doc"', "Élan", "", "Ash & Elm"]
PLACES = [
    dict(zip(("country", "state", "city"), place))
    for place in [
        *[("Land", "NA", "hot town")] * 4,
        ("Land", "NA", " Hot Town\xa0"),
        ("Isle/Nord", "NA", "hot town"),
        ("Land", "b_c", "a"),
        ("Land", "c", "a_b"),
        ("Land", "", ""),
        ("Île 100%", "QC", "d'ar-by 3rd ÉTANG"),
        ("007", "ST", 'comma, "quote"\nline'),
    ]
]
# A typical location, both sides of longitude ±180, both poles, and the area around (0, 0).
SITES = [
    (40.0, -100.0),
    (40.0, -100.0),
    (-17.0, 179.99),
    (89.98, 20.0),
    (-89.99, 0.0),
    (0.001, 0.001),
]
PHONES = [
    None,
    "N/A",
    "555-0100",
    "(555) 010-0001",
    "+1 555 010 0001",
    "25550100001",
    "1550100002",
    "５５５0100003x",
]
HOURS = [
    "Closed",
    " CLOSED ",
    "Open 24 Hours",
    "9am-5pm",
    "09:30 PM – 12:00 AM",
    "12am-12pm, 1pm-1pm",
    "9am-5pm,",
    "13pm-2pm",
]
DAYS = ["Mon", "TUESDAY", "sun", "Tues", " Mon", "New Year's Day"]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng: Random):
    """Return a timestamp near midnight UTC, drawn from a small set so that ties are common."""
    return noon_plus(
        days=rng.choice([-3, 0, 5, 6]),
        hours=12,
        minutes=rng.choice([-61, -15, -1, 0, 0, 9, 10, 45]),
    )


def _generate_coordinates(rng: Random) -> tuple[float, float]:
    lat, lng = rng.choice(SITES)
    spread = rng.choice([0.0003, 0.004, 0.05, 0.05, 0.4, 30])
    lat = lat + rng.uniform(-spread, spread)
    lat = lat if abs(lat) < 90 else (180 - abs(lat)) * lat / abs(lat)
    return round(lat, 7), round(
        (lng + rng.uniform(-spread, spread) + 180) % 360 - 180, 7
    )


def _generate_locations_array(rng: Random) -> str:
    values = [
        "3.20",
        "-0.0",
        "1E2",
        "123456789" * 5,
        "null",
        "true",
        '["a"]',
        '"\\u00e9\\n"',
    ]
    nested = [
        '["a"]',
        "[1.10, 2]",
        '{"z":1.50,"a":1e2}',
        '{"lat":1.50}',
        '{"a":1,"a":2}',
    ]

    def generate_entry() -> str:
        keys = rng.sample(
            ["address", "phone", "lat", "lng", "distance", "icon", "other", "lat"],
            rng.randint(0, 6),
        )
        members = [
            f'"{key}" : {rng.choice([*values, json.dumps(rng.choice(TEXTS))])}'
            for key in keys
        ]
        members = [
            member.replace(nested[0], nested[len(keys) % len(nested)])
            for member in members
        ]
        members = [
            member.replace('"lng"', '"l\\u006eg"') if len(keys) == 3 else member
            for member in members
        ]
        name = rng.choice([*NAMES, "Near Your Location", '"lat":1.50', None])
        return (
            "{"
            + ",".join(members + [f'"name":{json.dumps(name)}'] * (name is not None))
            + "}"
        )

    invalid_entries = [
        "null",
        '"advert"',
        "[]",
        '{"name":7}',
        '{"name":null}',
        "{'a':1}",
        "",
        '{"lat":NaN}',
        '{"lat":01}',
        '{"a":"];"}',
    ]
    entries = [generate_entry() for _ in range(rng.randint(0, 6))] + rng.sample(
        invalid_entries, rng.random() < 0.3
    )
    return "[" + ", ".join(entries) + rng.choice(["]"] * 12 + ["], zoom = [4]", "]]"])


def _generate_search_html(rng: Random) -> str | None:
    status_message = rng.choice(
        [
            *["You <b>are</b>&nbsp;\n here"] * 6,
            "Please refine your search criteria, try\tagain",
            "we could not verify your request",
            "you are here<!-- You are here --><script>'You are here'</script>",
        ]
    )
    names = rng.choices(NAMES, k=rng.randint(0, 6))
    links = "".join(
        f"<A CLASS='x recno-lookup'><i>{name.replace('&', '&amp;')}</A>"
        for name in names
    )
    list_id = rng.choice(
        ["hospitalLocatorResultsList"] * 9 + ["hospitallocatorresultslist"]
    )
    panel = f'<div title="a>b" class="hospital-locator">{status_message}<div id={list_id}>{links}</div></div>'
    script = rng.choice(
        [f"var locations =\n{_generate_locations_array(rng)};"] * 9
        + ["var locations = null;"]
    )
    page = f"<p>You are here</p>{panel}<script>{script}</script>"
    return rng.choice([page] * 12 + [None, "", "try again"])


def _generate_detail_html(rng: Random) -> str | None:
    contact_snippets = [
        '<a href=" https://oak.example/?a=1&amp;b=2 "><span>https://oak.example</span></a>',
        '<a href="https://mixed.example"><img src=x>https://mixed.example</a>',
        '<a name="web">see: here</a>',
        "<A HREF='mailto:mailto: a@oak.example'>mail: us</A>",
        "<div>Night Phone: ask: 555-0100&nbsp;</div>",
        "<div><div><b>Phone 555-0101</div></div>",
        "<div>Phone: <b>555-0102</b></div>",
        '<ul class="socials1-items"><li><a href="/1">A</a><li><a href>B</a><li><a href="/3"> A </a></ul>',
        '<ul class="socials1-items"><ul class="socials1-items"><a href=/in></a></ul><a href="/out"></a></ul>',
    ]
    bodies = [
        "<ul><li>Dr. O'Neil</li><li> </li><li>Cats <em>&amp; dogs</em><!-- <li>no</li> --></li></ul>",
        "<ul><li>one<li>two</ul>",
        "<table><tr><td>Mon</td><td>8</td></tr><tr><td>Tue</td><td>9</td><td>x</td></tr>"
        "<tr><td>Mon</td><td>7</td></tr></table>",
        "<p>We care for pets < 5 kg.<br><b>Really</p>",
        "",
    ]
    titles = [
        "Veterinarians",
        "Species Treated",
        "\n Hospital Hours ",
        "<b>Mission</b>",
        "MISSION",
    ]
    cards = [
        f'<div class="card x"><h3 class="card-header">{rng.choice(titles)}</h3>{rng.choice(bodies)}</div>'
        for _ in range(rng.randint(0, 6))
    ]
    short_row_card = "<div class=card><p class=card-header>Hospital Hours</p><table><tr><th>Day</th></tr></table></div>"
    cards.insert(
        rng.randint(0, len(cards)),
        rng.choice([""] * 4 + ['<div class="card"></div>', short_row_card]),
    )
    contact_lines = rng.sample(contact_snippets, rng.randint(0, 5)) + [
        '<ul class="socials1-items"><a>X</a></ul>'
    ] * (rng.random() < 0.1)
    page = (
        '<div id="hospitalLocatorDetailsAboveMap"><div class="card-body"><h2>Oak Annex</h2><div>Phone: 1</div></div>'
        f'<div class="card-body p-1">{"".join(contact_lines)}</span></div></div>'
        f'<div id="HospitalLocatorDetailsBelowMap">{"".join(cards)}</div>{rng.choice(bodies)}'
    )
    malformed_pages = [
        None,
        "",
        page.replace("card-body", "card-bodies"),
        page.replace("HospitalLocator", "hospitalLocator"),
    ]
    return rng.choice([page] * 6 + malformed_pages)


def _generate_facility_records(rng: Random) -> list[dict]:
    def generate_pairs(labels: list[str], values: list[str]) -> list[dict] | None:
        pairs = [
            {"label": rng.choice([*labels, None]), "value": rng.choice([*values, None])}
            for _ in range(4)
        ]
        return rng.choice([None, [], pairs, pairs[:1], [*pairs, None]])

    def generate_items(values: list[str]) -> list[str] | None:
        return rng.choice([None, [], rng.choices([*values, None, ""], k=4)])

    facility_names = [
        "Oak Hill Pet Clinic",
        "Oak Mill Pet Clinic",
        "OAK-HILL PET CLINICS",
        "Élan Vet",
        "Elan Vet",
        "Abcde",
        "Abcd",
        "?!",
    ]
    facility_names += ["𝔞𝔟𝔠𝔡𝔢 Vet", "𝔞𝔟x𝔡𝔢 Vet", "Abcdef", "Abcdeg", "N/A"]
    facilities = [
        (
            rng.choice(facility_names),
            rng.choice([f"{n} Road"] * 9 + [None, " 1 ROAD", "N/A"]),
        )
        for n in range(400)
    ]
    coordinates = [_generate_coordinates(rng) for _ in range(300)]
    rows = []
    for record_id in rng.sample(range(-50, 5000), 900):
        name, address = rng.choice([("Abcd", None), *rng.choices(facilities, k=2)])
        lat, lng = (f"{value:.7f}" for value in rng.choice(coordinates))
        invalid_coordinates = [
            (None, lng),
            ("N/A", "x"),
            (lat, " "),
            ("1,5", lng),
            ("NaN", lng),
            ("1e1", lng),
            ("90.1", lng),
            ("0", "-0.0"),
        ]
        latitude, longitude = rng.choice(
            [(lat, lng)] * 30 + [(f"\xa0{lat}\n", lng), *invalid_coordinates]
        )
        saved_at = _generate_timestamp(rng)
        rows.append(
            {
                "record_id": record_id,
                "run_id": rng.randint(1, 6),
                **rng.choice(PLACES),
                "pos": rng.randint(1, 5),
                "saved_at": saved_at,
                "loaded_at": rng.choice([saved_at, noon_plus(days=20)]),
                "name": name,
                "address": address,
                "phone": rng.choice(
                    [*PHONES, *(f"555-01{rng.randint(0, 300):05}" for _ in range(8))]
                ),
                "latitude": latitude,
                "longitude": longitude,
                "distance": rng.choice(
                    [
                        None,
                        "3.2 mi",
                        "-1",
                        " 20.0 ",
                        "20.01",
                        "0",
                        ".5",
                        str(rng.randint(1, 30)),
                    ]
                ),
                "practice": rng.choice(
                    [None, "", "N/A", "general", "general", "emergency", "Emergency"]
                ),
                "website": rng.choice(
                    [
                        None,
                        "N/A",
                        " HTTPS://www.Oak.example:80/x",
                        "http://oak.example?a",
                        "http://www./",
                    ]
                ),
                "email": rng.choice(
                    [
                        None,
                        "N/A",
                        " A@Oak.example ?x=@",
                        "a b@oak.example",
                        "a@b@c",
                        "@oak.example",
                    ]
                ),
                "social_media": generate_pairs(TEXTS, TEXTS),
                "veterinarians": generate_items(
                    ["Dr. Ann\xa0 Lee, DVM", "ann lee", "DR. DR. Zoë", "Dr.", "Dr. ,x"]
                ),
                "species_treated": generate_items(
                    ["Dogs", " DOGS\t", "Cats", " ", "Émus"]
                ),
                "hospital_hours": generate_pairs(DAYS, HOURS),
                "mission": rng.choice([None, *TEXTS]),
            }
        )
    return rows


def _generate_log_lines(rng: Random) -> list[dict]:
    messages = [
        *(
            "7. --> town, ST ",
            "8. --> ",
            "9. --> two\nlines",
            "1. Extracting --> x",
            "Searching for: a - b",
            "",
        ),
        *(
            "Extraction status ---> True",
            "Extraction status ---> False",
            "Data successfully saved to : x",
        ),
    ]
    invalid_timestamps = [
        "2026-02-30 01:00:00",
        "2026-03-08 24:00:00",
        "2026-03-08 23:59:60",
        "2026-13-01 00:00:00",
    ]
    rows = []
    for run_id in range(1, 5):
        line_numbers = {
            boundary + offset
            for boundary in (0, 4096, 8192, 90_000, 2**31 - 30)
            for offset in rng.sample(range(-20, 20), 15)
        }
        for line_no in sorted(line_numbers | {50_000}):
            timestamp = (
                f"2026-03-08 {rng.randint(0, 23):02}:{rng.choice(['00', '30'])}:00"
            )
            timestamp = rng.choice([timestamp] * 20 + invalid_timestamps)
            line = f"{timestamp},00{rng.randint(0, 1)} - {rng.choice(['INFO', 'ERROR'])} - {rng.choice(messages)}"
            line = rng.choice(
                [line] * 6 + [None, "", "  at frame", line[3:], line.lower()]
            )
            rows.append(
                {
                    "run_id": run_id,
                    "line_no": line_no,
                    "collector": f"node-{run_id % 3}",
                    "line": line,
                }
            )
    return rows


def _generate_export_rows(rng: Random) -> list[dict]:
    def generate_pairs_cell() -> str | None:
        valid_cell = repr(
            {rng.choice(TEXTS): rng.choice([*TEXTS, "\U000e0001"]) for _ in range(3)}
        )
        malformed_cells = [
            "see website",
            valid_cell[:-2],
            valid_cell + "x",
            "{'a': 1}",
            "{'a', 'b'}",
            "{'a': '\\x1'}",
            "N/A",
        ]
        return rng.choice(
            [valid_cell] * 9
            + [None, "", "{}", "{'a': '1', 'a': '\\101'}", *malformed_cells]
        )

    suffixes = [
        "_20260308_023000.xlsx",
        "_20260230_000000.xlsx",
        "_20260101_240000.xlsx",
        "_20260101_000000.xlsx.bak",
        ".xlsx",
    ]
    text_columns = [
        "state",
        "city",
        "name",
        "phone",
        "website",
        "veterinarians",
        "species_treated",
        "mission",
    ]
    return [
        {
            "file_path": f"out/town_ST{rng.choice(suffixes)}",
            "row_no": row_no,
            **{name: rng.choice([None, "a; ; b; ", *TEXTS]) for name in text_columns},
            "social_media": generate_pairs_cell(),
            "hospital_hours": generate_pairs_cell(),
        }
        for row_no in range(1, 120)
    ]


def _generate_archive_files(rng: Random) -> list[dict]:
    def generate_content() -> str | None:
        keys = rng.choices(["hot town_NA", "a_b_c", "_", "Zoë_\n", "a.b"], k=4)
        values = [
            rng.choice(
                [_generate_locations_array(rng)] * 4 + ['"[1]"', "null", "1.50", "{}"]
            )
            for _ in keys
        ]
        document = (
            " {\n"
            + ",\n".join(
                f"{json.dumps(key)}: {value}" for key, value in zip(keys, values)
            )
            + "}\n"
        )
        return rng.choice(
            [document] * 16
            + [
                None,
                "",
                "{}",
                "[]",
                document[:-9],
                document + "{}",
                document[:-2] + ",}",
            ]
        )

    return [
        {
            "file_path": f"{rng.choice('aZé')}/{n}.json",
            "file_day": noon_plus(days=n % 8).date(),
            "modified_at": noon_plus(hours=n % 3),
            "content": generate_content(),
        }
        for n in range(80)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)

    def generate_attempt_row(**columns) -> dict:
        timestamp = _generate_timestamp(rng)
        timestamps = {
            "captured_at": timestamp,
            "attempted_at": timestamp,
            "loaded_at": _generate_timestamp(rng),
        }
        return {
            "run_id": rng.randint(1, 9),
            **rng.choice(PLACES),
            "attempt": rng.randint(1, 7),
            **timestamps,
            **columns,
        }

    search_pages = [
        generate_attempt_row(
            page_id=page_id,
            kind=rng.choice(["search"] * 7 + ["refresh", "refresh", "Search"]),
            after_page_id=rng.choice([None, *range(8)]),
            error=rng.choice([None] * 14 + ["", "timeout"]),
            html=_generate_search_html(rng),
        )
        for page_id in range(300)
    ]
    detail_pages = [
        generate_attempt_row(
            page_id=page_id,
            search_page_id=rng.choice([1, rng.randint(-3, 60), rng.randint(0, 300)]),
            link_no=rng.randint(1, 3),
            hospital_name=rng.choice(NAMES),
            html=_generate_detail_html(rng),
        )
        for page_id in range(1200)
    ]
    outcomes = ["yes", "yes", "no", "unverified", "failed", "exception", "YES", None]
    attempts = [
        generate_attempt_row(
            attempt_id=attempt_id,
            outcome=rng.choice(outcomes),
            list_ok=rng.choice([True, False, None]),
        )
        for attempt_id in rng.sample(range(1000), 250)
    ]
    work_list = [
        {
            "source_file": rng.choice(
                ["a/b c/input.xlsx", "x_input.xlsx", "INPUT.XLSX", "input.xlsx.bak"]
            ),
            "row_no": row_no,
            **{name: value or None for name, value in rng.choice(PLACES[:-1]).items()},
            "data": rng.choice(
                [None, "", "added", "\xa0not found\t", "Added", "not  found", " error"]
            ),
        }
        for row_no in rng.sample(range(1, 20_000), 120)
    ]
    invalid_coordinates = [
        (None, 1.0),
        (0.0, 0.0),
        (91.0, 0.0),
        (float("nan"), 1.0),
        (1.0, float("-inf")),
    ]
    centres = [
        {
            **rng.choice(
                [
                    *PLACES,
                    {"state": " ", "city": "x"},
                    {"city": f" New {n % 9}"},
                    {"city": f"NEW {n % 9}"},
                ]
            ),
            **dict(
                zip(
                    ("latitude", "longitude"),
                    rng.choice(
                        [_generate_coordinates(rng)] * 40
                        + invalid_coordinates
                        + [(-17.0, -180.0)]
                    ),
                )
            ),
            "population": rng.choice([None, 0, 2**31 - 1, 500]),
        }
        for n in range(200)
    ]
    html_fragments = [
        "<nav>",
        "</nav>",
        "<A href=' /x?a&amp;amp;b '>",
        "<a>",
        "</a>",
        "<H1>",
        "</h1>",
        "<div class='x ad'>",
        "</div>",
    ]
    html_fragments += [
        "<footer>",
        "<p>",
        "</p>",
        "<br>",
        "<!-- <h1> -->",
        "<script>'<h1>';track(07)</script>",
        "&copy; ",
        "x < y",
        "\xa0",
    ]
    pages = [
        {
            "html": "<title>T</title>" * (n % 2)
            + "".join(rng.choices(html_fragments, k=n % 30))
        }
        for n in range(300)
    ]
    return append_input_files(
        data_dir,
        work_list=work_list,
        place_centres=centres,
        search_pages=_with_duplicates(rng, search_pages),
        detail_pages=_with_duplicates(rng, detail_pages),
        search_attempts=_with_duplicates(rng, attempts),
        facility_records=_with_duplicates(rng, _generate_facility_records(rng)),
        log_lines=_with_duplicates(rng, _generate_log_lines(rng)),
        export_rows=_with_duplicates(rng, _generate_export_rows(rng)),
        archive_files=_generate_archive_files(rng),
        pages=[*pages, {"html": None}],
    )
