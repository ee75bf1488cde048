"""Slow, single-machine reference implementations of the jobs that cannot be expressed in SQL.

They share no code with the library: pages are parsed with the standard HTML parser, JSON with
the standard decoder, and cells are serialized with ``repr`` and parsed with ``ast``.
"""

import ast
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cached_property
from html.parser import HTMLParser

import numpy as np

from tests.helpers import JOBS, assert_same_rows, load, collect_dicts, run_reference_sql

LISTING_FIELDS = [
    "name",
    "address",
    "phone",
    "latitude",
    "longitude",
    "distance",
    "practice",
]
DETAIL_FIELDS = [
    "website",
    "email",
    "social_media",
    "veterinarians",
    "species_treated",
    "hospital_hours",
    "mission",
]
SECTION_TITLE_TO_FIELD = {
    name.replace("_", " ").title(): name for name in DETAIL_FIELDS[3:]
}
PLACE_KEY = ["country", "state", "city"]
WORK_UNIT_KEY = ["run_id", *PLACE_KEY]


class Node:
    def __init__(self, tag="", attributes=()):
        self.tag, self.children = tag, []
        self.attributes = {name: value or "" for name, value in attributes}

    def walk(self):
        for child in self.children:
            if isinstance(child, Node) and child.tag not in ("", "script", "style"):
                yield child
                yield from child.walk()

    def all(self, tag=None, word=None, id=None):
        return [
            node
            for node in self.walk()
            if tag in (None, node.tag)
            and id in (None, node.attributes.get("id"))
            and word in (None, *node.attributes.get("class", "").split())
        ]

    def one(self, tag=None, word=None, id=None):
        return next(iter(self.all(tag, word, id)), None)

    def raw_text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )

    @property
    def text(self):
        return self.raw_text().strip()

    @property
    def sole(self):
        if len(self.children) != 1 or self.tag in ("script", "style"):
            return ""
        return (
            self.children[0]
            if isinstance(self.children[0], str)
            else self.children[0].sole
        )

    @property
    def href(self):
        return self.attributes["href"].strip() if "href" in self.attributes else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node()]

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(node := Node(tag, attrs))
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        children = self.path[-1].children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )

    def handle_comment(self, data):
        self.path[-1].children.append(Node())


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


class Written(float):
    """A JSON number that preserves its source text."""

    def __init__(self, text):
        self.text = text


def _with_source_text(parse, base_type):
    """Wrap a JSON array or object parser to attach the source text to each parsed value."""
    source_text_type = type("Written", (base_type,), {})

    def parse_with_source_text(text_and_offset, *args):
        (text, start), (value, end) = text_and_offset, parse(text_and_offset, *args)
        value = source_text_type(value)
        value.text = text[start - 1 : end]
        return value, end

    return parse_with_source_text


_DECODER = json.JSONDecoder(parse_int=Written, parse_float=Written, parse_constant=int)
_DECODER.parse_array = _with_source_text(_DECODER.parse_array, list)
_DECODER.parse_object = _with_source_text(_DECODER.parse_object, dict)
_DECODER.scan_once = json.scanner.py_make_scanner(_DECODER)


def parse_strict_json(text):
    """Return the parsed value, or None if the text is not strictly valid JSON."""
    try:
        return _DECODER.decode(text or "")
    except ValueError:
        return None


def parse_location_records(entries):
    """Return the hospital records in a locations array, or None if any entry is invalid."""
    if not all(
        isinstance(entry, dict) and isinstance(entry.get("name", ""), str)
        for entry in entries
    ):
        return None

    def format_value(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value) if isinstance(value, bool) else value.text

    keys = ["name", "address", "phone", "lat", "lng", "distance", "icon"]
    rows = [
        {
            field: format_value(entry.get(key, "N/A"))
            for key, field in zip(keys, LISTING_FIELDS)
        }
        for entry in entries
    ]
    return [
        {**row, "name": row["name"].strip()}
        for row in rows
        if "Your Location" not in row["name"]
    ]


def parse_search_page(page):
    root = parse_html(page["html"])
    panel = root.one(word="hospital-locator")
    results = root.one("div", id="hospitalLocatorResultsList")
    panel_text = " ".join(panel.text.split()) if panel else ""
    outcome_phrases = {
        "yes": "You are here",
        "no": "Please refine your search criteria",
        "unverified": "we could not verify your request",
    }
    outcome = next(
        (name for name, phrase in outcome_phrases.items() if phrase in panel_text),
        "failed",
    )
    arrays = re.findall(r"var locations\s*=\s*(\[[\s\S]*?\]);", page["html"] or "")
    entries = parse_strict_json(arrays[0]) if arrays and results else None
    records = None if entries is None else parse_location_records(entries)
    required_values = {
        "no_html": page["html"],
        "no_results_list": results,
        "no_locations": arrays or None,
        "bad_json": entries,
        "bad_entry": records,
    }
    has_error = page["error"] is not None
    return {
        **page,
        "outcome": "exception" if has_error else outcome,
        "result": (
            "failed"
            if has_error or not panel
            else "empty" if "try again" in panel_text else "refreshed!"
        ),
        "reason": next(
            (reason for reason, value in required_values.items() if value is None), None
        ),
        "entries": entries,
        "records": records or [],
        "links": (
            [link.text for link in results.all(word="recno-lookup")] if results else []
        ),
    }


def _get_card_title(card):
    return next((header.text for header in card.all(word="card-header")), "N/A")


def _extract_detail_fields(root):
    """Yield a detail page's (field, value) pairs in assignment order; callers must stop at a failure reason."""
    above_map = root.one("div", id="hospitalLocatorDetailsAboveMap")
    if not above_map or not above_map.all("div", "card-body"):
        yield "reason", "no_card_body" if above_map else "no_above_map"
    contact_card = above_map.all("div", "card-body")[-1]
    links = [link for link in contact_card.all("a") if link.href is not None]
    yield "website", next((link.href for link in links if ":" in link.sole), "N/A")
    phones = (
        div.sole.rpartition(":")[2].strip()
        for div in contact_card.all("div")
        if "Phone" in div.sole
    )
    yield "phone", next(phones, "N/A")
    yield "email", next(
        (
            "".join(link.href.split("mailto:")).strip()
            for link in links
            if "mailto:" in link.href
        ),
        "N/A",
    )
    social_links = [
        link
        for social_list in contact_card.all("ul", "socials1-items")
        for link in social_list.all("a")
    ]
    if any(link.href is None for link in social_links):
        yield "reason", "social_without_href"
    yield "social_media", list(
        {link.text: link.href for link in links if link in social_links}.items()
    )

    below_map = root.one("div", id="HospitalLocatorDetailsBelowMap")
    if not below_map:
        yield "reason", "no_below_map"
    nodes = list(root.walk())
    for card in below_map.all(word="card"):
        field, following_nodes = (
            SECTION_TITLE_TO_FIELD.get(_get_card_title(card)),
            nodes[nodes.index(card) + 1 :],
        )
        if field == "mission":
            yield field, next(
                (node.text for node in following_nodes if node.tag == "p"), "N/A"
            )
        elif field == "hospital_hours":
            rows = [
                [cell.text for cell in row.all("td")[:2]]
                for row in (card.one("table") or Node()).all("tr")
            ]
            if any(len(row) < 2 for row in rows):
                yield "reason", "short_hours_row"
            yield field, list(dict(rows).items())
        elif field:
            yield field, [
                item.text
                for item in next(
                    (node for node in following_nodes if node.tag == "ul"), Node()
                ).all("li")
            ]


def parse_detail_page(page):
    root = parse_html(page["html"])
    fields = {}
    reason = None
    for name, value in _extract_detail_fields(root):
        if name == "reason":
            reason = "no_html" if page["html"] is None else value
            break
        fields[name] = value
    below_map = root.one("div", id="HospitalLocatorDetailsBelowMap")
    titles = below_map and {
        _get_card_title(card) for card in below_map.all(word="card")
    }
    return {
        **page,
        "name": page["hospital_name"].strip(),
        "reason": reason,
        "fields": fields,
        "titles": titles,
    }


def pick(row, *columns):
    return tuple(row.get(column) for column in columns)


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[pick(row, *key_columns)].append(row)
    return groups


def get_used_attempts(attempts, is_terminal):
    first_four = sorted(attempts, key=lambda page: pick(page, "attempt", "page_id"))[:4]
    return next(
        (
            first_four[: index + 1]
            for index, page in enumerate(first_four)
            if is_terminal(page)
        ),
        first_four,
    )


def title_case(text):
    return "".join(
        (
            (char.lower() if prev_char.isalpha() else char.upper())
            if char.isalpha()
            else char
        )
        for prev_char, char in zip(" " + text, text)
    )


def format_pairs_cell(pairs):
    pairs = [
        tuple(pair.values()) if isinstance(pair, dict) else pair
        for pair in pairs
        if pair
    ]
    return (
        "{"
        + ", ".join(
            f"{label!r}: {value!r}"
            for label, value in pairs
            if None not in (label, value)
        )
        + "}"
    )


def flatten_fields(record):
    cells = {name: record.get(name) for name in LISTING_FIELDS + DETAIL_FIELDS}
    for name in ("website", "email", "mission"):
        cells[name] = "N/A" if cells[name] is None else cells[name]
    for name in ("veterinarians", "species_treated"):
        cells[name] = "; ".join(item for item in cells[name] or [] if item is not None)
    cells["social_media"] = (
        ""
        if cells["social_media"] is None
        else format_pairs_cell(cells["social_media"])
    )
    cells["hospital_hours"] = format_pairs_cell(cells["hospital_hours"] or [])
    return tuple(cells.values())


def parse_pairs_cell(cell):
    try:
        dict_node = ast.parse(cell or "", mode="eval").body
        pairs = [
            (label.value, value.value)
            for label, value in zip(dict_node.keys, dict_node.values)
        ]
    except (SyntaxError, AttributeError):
        return None
    return (
        pairs if all(isinstance(item, str) for pair in pairs for item in pair) else None
    )


def haversine_miles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (lat_a, lng_a), (lat_b, lng_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * 3958.8 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


class ReferenceJobs:
    """Reference implementations; each job method returns the expected rows for the job of the same name."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def distinct(self, name, *key_columns):
        return [
            duplicates[0]
            for duplicates in group_rows(
                load(self.data_dir, name), *key_columns
            ).values()
        ]

    @cached_property
    def all_search_pages(self):
        return [
            parse_search_page(page) for page in self.distinct("search_pages", "page_id")
        ]

    @cached_property
    def searches(self):
        return [page for page in self.all_search_pages if page["kind"] == "search"]

    @cached_property
    def details(self):
        return [
            parse_detail_page(page) for page in self.distinct("detail_pages", "page_id")
        ]

    @cached_property
    def listed(self):
        return [
            {**page, "pos": pos, **row}
            for page in self.searches
            for pos, row in enumerate(page["records"], 1)
        ]

    @cached_property
    def visits(self):
        visits = sorted(group_rows(self.details, "search_page_id", "link_no").items())
        return [
            (
                key,
                attempts,
                get_used_attempts(attempts, lambda page: not page["reason"]),
            )
            for key, attempts in visits
        ]

    @cached_property
    def enriched(self):
        attempts_by_key = group_rows(
            (page for _, _, pages in self.visits for page in pages),
            "search_page_id",
            "name",
        )
        rows = []
        for key, same_name_rows in group_rows(self.listed, "page_id", "name").items():
            updates = {
                name: value
                for page in attempts_by_key[key]
                for name, value in page["fields"].items()
            }
            rows.append(
                {
                    **same_name_rows[0],
                    **updates,
                    "tries": attempts_by_key[key],
                    "first": True,
                }
            )
            rows.extend(
                {**row, "tries": attempts_by_key[key], "first": False}
                for row in same_name_rows[1:]
            )
        return rows

    @cached_property
    def work(self):
        rows = [
            {name: "" if cell is None else cell for name, cell in row.items()}
            for row in load(self.data_dir, "work_list")
        ]
        for row in rows:
            is_done = row["data"].strip() in ("added", "not found")
            row["pending"] = row["source_file"].endswith("input.xlsx") and not is_done
        return rows

    @cached_property
    def units(self):
        """Return each pending work unit with its pages, its status and the page that determined the status."""
        pending_places = {pick(row, *PLACE_KEY) for row in self.work if row["pending"]}

        def get_status(page):
            if page["outcome"] == "yes":
                return None if page["reason"] else "added"
            return "error" if page["outcome"] == "exception" else "not found"

        units = []
        for key, pages in group_rows(self.searches, *WORK_UNIT_KEY).items():
            used_attempts = get_used_attempts(
                pages,
                lambda page: page["outcome"] == "no"
                or get_status(page) in ("added", "error"),
            )
            deciding_page = next(filter(get_status, reversed(used_attempts)), None)
            if key[1:] in pending_places:
                units.append(
                    {
                        **(deciding_page or pages[0]),
                        "pages": pages,
                        "status": deciding_page and get_status(deciding_page),
                    }
                )
        return units

    def search_outcomes(self):
        return [
            pick(page, "page_id", *WORK_UNIT_KEY, "attempt", "outcome")
            for page in self.searches
        ]

    def listing_page_checks(self):
        return [
            (
                page["page_id"],
                page["reason"],
                None if page["entries"] is None else len(page["entries"]),
            )
            for page in self.searches
        ]

    def listing_records(self):
        return [
            pick(row, "page_id", "pos", *WORK_UNIT_KEY, *LISTING_FIELDS)
            for row in self.listed
        ]

    def stream_listing_ingest(self):
        return [
            (
                *pick(row, "page_id", "pos", *WORK_UNIT_KEY),
                row["captured_at"].date(),
                *pick(row, *LISTING_FIELDS),
            )
            for row in self.listed
        ]

    def refresh_resolution(self):
        pages = [page for page in self.all_search_pages if page["kind"] == "refresh"]
        for (after_page_id,), attempts in group_rows(pages, "after_page_id").items():
            used_attempts = get_used_attempts(
                attempts, lambda page: page["result"] == "refreshed!"
            )
            if after_page_id is not None:
                yield after_page_id, len(attempts), len(used_attempts), *pick(
                    used_attempts[-1], "page_id", "result"
                )

    def result_names(self):
        return [
            (page["page_id"], *link)
            for page in self.searches
            for link in enumerate(page["links"], 1)
        ]

    def link_substring_matches(self):
        for page in self.searches:
            links = list(enumerate(page["links"], 1))
            for link_no, name in links:
                first_match = next(link for link in links if name in link[1])
                match_type = (
                    "own"
                    if first_match[0] == link_no
                    else "same_name" if first_match[1] == name else "other_name"
                )
                yield page["page_id"], link_no, name, *(
                    (None, None, "unreachable")
                    if '"' in name
                    else (*first_match, match_type)
                )

    def detail_page_checks(self):
        return [pick(page, "page_id", "reason") for page in self.details]

    def detail_records(self):
        return [
            (
                page["page_id"],
                page["reason"],
                *pick(page["fields"], "website", "phone", *DETAIL_FIELDS[1:]),
            )
            for page in self.details
        ]

    def detail_contacts(self):
        pages = [page for page in self.details if page["fields"]]
        return [
            (page["page_id"], *pick(page["fields"], "website", "phone", "email"))
            for page in pages
        ]

    def detail_social_links(self):
        for page in self.details:
            for pos, link in enumerate(page["fields"].get("social_media", []), 1):
                yield page["page_id"], pos, *link

    def detail_sections(self):
        for page in self.details:
            for section, field in SECTION_TITLE_TO_FIELD.items():
                items = [] if page["reason"] else page["fields"].get(field, [])
                for pos, item in enumerate(
                    [items] if isinstance(items, str) else items, 1
                ):
                    yield page["page_id"], section, pos, *(
                        (None, item) if isinstance(item, str) else item
                    )

    def detail_visit_resolution(self):
        for key, attempts, used_attempts in self.visits:
            last_attempt = used_attempts[-1]
            yield *key, len(attempts), len(used_attempts), not last_attempt[
                "reason"
            ], *pick(last_attempt, "page_id", "hospital_name", "reason")

    def wrong_hospital_pages(self):
        for page in self.details:
            above_map = (
                parse_html(page["html"]).one("div", id="hospitalLocatorDetailsAboveMap")
                or Node()
            )
            for heading in above_map.all("h2")[:1]:
                requested_name = page["name"]
                displayed_name = heading.text
                if [*filter(str.isalnum, requested_name.lower())] != [
                    *filter(str.isalnum, displayed_name.lower())
                ]:
                    yield *pick(
                        page, "page_id", "search_page_id", *WORK_UNIT_KEY
                    ), requested_name, displayed_name, requested_name in displayed_name

    def markup_drift(self):
        pages = [
            (page["captured_at"].date(), page["titles"])
            for page in self.details
            if page["titles"] is not None
        ]
        pages_per_day = Counter(day for day, _ in pages)
        counts = Counter((day, title) for day, titles in pages for title in titles)
        for (day, title), count in counts.items():
            first_day = min(
                other_day for other_day, other_title in counts if other_title == title
            )
            yield day, title, count, count / pages_per_day[
                day
            ], title in SECTION_TITLE_TO_FIELD, first_day

    def web_page_fields(self):
        for page in load(self.data_dir, "pages"):
            root = parse_html(page["html"])
            nodes = [
                root.one("title"),
                root.one("h1"),
                root.one("div", "ad"),
                root.one("footer"),
            ]
            tracking_ids = [
                *re.findall(r"track\(([0-9]+)\)", page["html"] or ""),
                "N/A",
            ]
            yield page["page_id"], *(
                node.text if node else "N/A" for node in nodes
            ), tracking_ids[0]

    def web_page_links(self):
        for page in load(self.data_dir, "pages"):
            for link_no, link in enumerate(
                (parse_html(page["html"]).one("nav") or Node()).all("a"), 1
            ):
                yield page["page_id"], link_no, link.text, link.href

    def enriched_facilities(self):
        return [
            (
                *pick(row, "page_id", "pos", *LISTING_FIELDS, *DETAIL_FIELDS),
                "website" in row,
            )
            for row in self.enriched
        ]

    def stream_enriched_facilities(self):
        for row in self.enriched:
            yield *pick(row, "page_id", "pos", *PLACE_KEY[:2]), title_case(
                row["city"]
            ), *flatten_fields(row), "website" in row

    def detail_gaps(self):
        for row in self.enriched:
            if not row["first"] or all(page["reason"] for page in row["tries"]):
                cause = (
                    "shadowed"
                    if not row["first"]
                    else "failed" if row["tries"] else "not_visited"
                )
                yield *pick(row, "page_id", "pos", *PLACE_KEY, "name"), cause, len(
                    row["tries"]
                )

    @cached_property
    def orphans(self):
        listings_by_key = group_rows(self.listed, "page_id", "name")
        search_page_ids = {page["page_id"] for page in self.searches}
        return [
            {
                **page,
                "cause": (
                    "name_not_listed"
                    if page["search_page_id"] in search_page_ids
                    else "no_search_page"
                ),
            }
            for page in self.details
            if pick(page, "search_page_id", "name") not in listings_by_key
        ]

    def orphan_detail_pages(self):
        return [
            pick(page, "page_id", "search_page_id", "run_id", "name", "cause")
            for page in self.orphans
        ]

    def page_rejects(self):
        stages = [
            (
                "search",
                "outcome",
                [
                    page
                    for page in self.searches
                    if page["outcome"] not in ("yes", "no")
                ],
            ),
            (
                "listing",
                "reason",
                [page for page in self.searches if page["outcome"] == "yes"],
            ),
            ("detail", "reason", self.details),
            ("match", "cause", self.orphans),
        ]
        for stage, reason_field, pages in stages:
            yield from (
                (
                    stage,
                    *pick(page, "page_id", reason_field, *WORK_UNIT_KEY, "captured_at"),
                )
                for page in pages
                if page[reason_field]
            )

    def run_audit(self):
        searches = group_rows(self.searches, *PLACE_KEY[:2])
        details = group_rows(self.details, *PLACE_KEY[:2])
        for state_key in {*searches, *details}:
            outcome_counts = Counter(page["outcome"] for page in searches[state_key])
            successful_searches = [
                page for page in searches[state_key] if page["outcome"] == "yes"
            ]
            yield (
                *state_key,
                len(searches[state_key]),
                len({page["city"] for page in searches[state_key]}),
                *(
                    outcome_counts[name]
                    for name in ("yes", "no", "unverified", "failed", "exception")
                ),
                sum(bool(page["reason"]) for page in successful_searches),
                sum(len(page["records"]) for page in successful_searches),
                len(details[state_key]),
                sum(bool(page["reason"]) for page in details[state_key]),
            )

    def directory_run(self):
        accepted_page_ids = {
            unit["page_id"] for unit in self.units if unit["status"] == "added"
        }
        for row in self.enriched:
            if row["page_id"] in accepted_page_ids:
                yield *pick(row, "page_id", "pos", *WORK_UNIT_KEY[:3]), title_case(
                    row["city"]
                ), *flatten_fields(row)

    def directory_run_resume(self):
        for unit in self.units:
            is_before_cutoff = min(
                page["captured_at"] for page in unit["pages"]
            ) < datetime(2026, 3, 16, tzinfo=UTC)
            yield *pick(unit, *WORK_UNIT_KEY, "status"), len(unit["records"]) * (
                unit["status"] == "added"
            ), 2 - is_before_cutoff

    def directory_city_files(self):
        header = [
            name.replace("_", " ").title()
            for name in ("state", "city", *LISTING_FIELDS, *DETAIL_FIELDS)
        ]
        rows_by_page = defaultdict(list)
        for page_id, pos, _, _, *cells in self.directory_run():
            rows_by_page[page_id].append((pos, [cell or "" for cell in cells]))
        for unit in self.units:
            file_stem = (
                f"{unit['city']}_{unit['state']}_{unit['captured_at']:%Y%m%d_%H%M%S}"
            )
            for row_no, cells in (
                [(0, header), *rows_by_page[unit["page_id"]]]
                if unit["status"] == "added"
                else ()
            ):
                yield unit["page_id"], row_no, unit["run_id"], unit[
                    "country"
                ], file_stem, cells

    def successive_runs(self):
        cutoff = datetime(2026, 3, 16, tzinfo=UTC)
        early_run_ids = {
            page["run_id"]
            for page in self.all_search_pages
            if page["captured_at"] < cutoff
        }
        work_rows = [{**row, "origin": "list"} for row in self.work]
        row_counts_by_unit = {}

        def apply_searches(searches):
            reference = ReferenceJobs(self.data_dir)
            reference.work, reference.searches = work_rows, searches
            row_counts_by_unit.update(
                {
                    pick(u, *WORK_UNIT_KEY): len(u["records"])
                    for u in reference.units
                    if u["status"] == "added"
                }
            )
            for row, (*_, status, run_id) in zip(
                work_rows, list(reference.work_list_after_run())
            ):
                if run_id is not None:
                    row.update(data=status, run_id=run_id, pending=status == "error")

        apply_searches(
            [page for page in self.searches if page["run_id"] in early_run_ids]
        )
        for row in work_rows:
            row["first_data"] = row["data"]
        for city in run_reference_sql("work_list_extend", self.data_dir).to_pylist():
            work_rows.append(
                {
                    **city,
                    "origin": "gazetteer",
                    "row_id": city["centre_id"],
                    "pending": True,
                }
            )
        apply_searches(self.searches)
        row_counts_by_place = Counter()
        for (_, *place), count in row_counts_by_unit.items():
            row_counts_by_place[tuple(place)] += count
        for row in work_rows:
            yield *pick(
                row, "origin", "row_id", *PLACE_KEY, "first_data", "data", "run_id"
            ), row_counts_by_place[pick(row, *PLACE_KEY)]

    def work_list_after_run(self):
        resolved_units = sorted(
            (unit for unit in self.units if unit["status"]),
            key=lambda u: pick(u, "captured_at", "page_id"),
        )
        latest_by_place = {
            pick(unit, *PLACE_KEY): pick(unit, "status", "run_id")
            for unit in resolved_units
        }
        for row in self.work:
            outcome = (
                row["pending"] and latest_by_place.get(pick(row, *PLACE_KEY))
            ) or (row["data"], None)
            yield *pick(row, "row_id", "source_file", *PLACE_KEY, "data"), *outcome

    def archive_entries(self):
        for file in sorted(
            load(self.data_dir, "archive_files"),
            key=lambda f: pick(f, "modified_at", "file_path"),
        ):
            content = parse_strict_json(file["content"])
            for key, value in content.items() if isinstance(content, dict) else ():
                yield file["file_path"], key, file["file_day"], (
                    len(value) if isinstance(value, list) else None
                ), value

    @cached_property
    def archived(self):
        return {
            (day, key): (None, path, count, value)
            for path, key, day, count, value in self.archive_entries()
        }

    def archive_replay(self):
        for key, (_, _, count, value) in self.archived.items():
            for pos, row in enumerate(
                (count and parse_location_records(value)) or [], 1
            ):
                yield *key, pos, *row.values()

    def stream_daily_archive(self):
        pages = [
            page
            for page in self.searches
            if page["outcome"] == "yes" and page["entries"] is not None
        ]
        pages.sort(key=lambda page: pick(page, "captured_at", "page_id"))
        latest_pages = {
            (page["captured_at"].date(), f"{page['city']}_{page['state']}"): page
            for page in pages
        }
        for key, page in latest_pages.items():
            yield *key, *pick(page, "page_id", "captured_at"), len(
                page["entries"]
            ), page["entries"]

    def daily_archive_upsert(self):
        updates = {
            (day, key): (page_id, None, *value)
            for day, key, page_id, _, *value in self.stream_daily_archive()
        }
        return [(*key, *value) for key, value in (self.archived | updates).items()]

    def facility_flat_export(self):
        for row in self.distinct("facility_records", "record_id"):
            file_stem = f"{row['city']}_{row['state']}_{row['saved_at']:%Y%m%d_%H%M%S}"
            place = (row["country"], row["state"], title_case(row["city"]))
            yield row["record_id"], row["run_id"], file_stem, *place, row[
                "pos"
            ], *flatten_fields(row)

    def facility_batches_union(self):
        records = self.distinct("facility_records", "record_id")
        for origin, id_column, rows in (
            ("listing", "page_id", self.listed),
            ("record", "record_id", records),
        ):
            for row in rows:
                yield origin, row[id_column], None, *pick(
                    row, "pos", *PLACE_KEY[:2]
                ), title_case(row["city"]), *flatten_fields(row)
        for row in self.distinct("export_rows", "file_path", "row_no"):
            yield "export", None, *pick(
                row, "file_path", "row_no", *PLACE_KEY, *LISTING_FIELDS, *DETAIL_FIELDS
            )

    def duplicate_facility_pairs(self):
        facilities = []
        for records in group_rows(
            load(self.data_dir, "facility_records"), "name", "address"
        ).values():
            latest_record = max(
                records, key=lambda record: pick(record, "saved_at", "record_id")
            )
            coordinate_strings = [
                (text or "").strip()
                for text in pick(latest_record, "latitude", "longitude")
            ]
            if all(
                re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
                for text in coordinate_strings
            ):
                lat, lng = map(float, coordinate_strings)
                normalized_name = "".join(
                    filter(str.isalnum, latest_record["name"].lower())
                )
                if (
                    abs(lat) <= 90
                    and abs(lng) <= 180
                    and (lat or lng)
                    and normalized_name
                ):
                    facilities.append(
                        (
                            latest_record["record_id"],
                            latest_record["name"],
                            normalized_name,
                            (lat, lng),
                        )
                    )
        ids, names, normalized_name, points = zip(*sorted(facilities))
        distance_miles = haversine_miles(points, points)
        for i, j in np.argwhere(np.triu(distance_miles <= 0.25, 1)):
            edits = edit_distance(normalized_name[i], normalized_name[j])
            if 5 * edits <= max(len(normalized_name[i]), len(normalized_name[j])):
                yield ids[i], ids[j], names[i], names[j], edits, float(
                    distance_miles[i, j]
                )

    def export_read_back(self):
        for row in self.distinct("export_rows", "file_path", "row_no"):
            try:
                exported_at = datetime.strptime(
                    row["file_path"][-21:], "_%Y%m%d_%H%M%S.xlsx"
                )
            except ValueError:
                exported_at = None
            cells = {
                name: None if row[name] == "N/A" else row[name]
                for name in LISTING_FIELDS + DETAIL_FIELDS
            }
            cells |= {
                name: row[name].split("; ") if row[name] else []
                for name in ("veterinarians", "species_treated")
            }
            pairs = {
                name: parse_pairs_cell(row[name])
                for name in ("social_media", "hospital_hours")
            }
            is_malformed = any(
                bool(row[name]) and value is None for name, value in pairs.items()
            )
            yield row["file_path"], row["row_no"], exported_at, row["state"], row[
                "city"
            ], *(cells | pairs).values(), is_malformed


def assert_matches_reference(spark, name, plain, **options):
    """Run a job and assert that it matches the reference method on ``plain``, ignoring JSON formatting."""
    result_df = JOBS[name](spark, plain.data_dir, **options)
    actual, expected = collect_dicts(result_df), list(getattr(plain, name)())
    if result_df.columns[-2:] == ["file_path", "cells"]:
        paths = {(row["search_page_id"], row.pop("file_path")) for row in actual}
        assert len(paths) == len(dict(paths)) == len({path for _, path in paths})
    if result_df.columns[-1] == "locations":
        actual = [
            {**row, "locations": json.dumps(parse_strict_json(row["locations"]))}
            for row in actual
        ]
        expected = [(*row[:-1], json.dumps(row[-1])) for row in expected]
    assert_same_rows(actual, expected)
    return result_df
