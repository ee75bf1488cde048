"""Selectors and patterns for parsing a site's pages. The defaults describe the hospital directory.

See ``clinicatlas.functions.markup`` for the selector syntax. Pass a custom layout to a job to handle
a redesign or parse another site.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SearchLayout:
    """Layout of the search results page."""

    panel: str = ".hospital-locator"
    results_list: str = "div#hospitalLocatorResultsList"
    result_link: str = ".recno-lookup"
    # Group 1 captures the JSON array of locations.
    locations_pattern: str = r"var locations\s*=\s*(\[[\s\S]*?\]);"
    # (panel phrase, search outcome) pairs; the first matching phrase takes precedence.
    verdicts: tuple[tuple[str, str], ...] = (
        ("You are here", "yes"),
        ("Please refine your search criteria", "no"),
        ("we could not verify your request", "unverified"),
    )
    # Panel text shown when a repeated search returns no results.
    empty_refresh: str = "try again"


@dataclass(frozen=True)
class DetailLayout:
    """Layout of a hospital detail page: a contact card above the map and titled cards below it."""

    above_map: str = "div#hospitalLocatorDetailsAboveMap"
    hospital_name: str = "h2"
    contact_card: str = "div.card-body"
    social_list: str = "ul.socials1-items"
    phone_label: str = "Phone"
    below_map: str = "div#HospitalLocatorDetailsBelowMap"
    card: str = ".card"
    card_title: str = ".card-header"
    # Accepted card titles for each section; the first is the canonical name used in the output.
    veterinarians: tuple[str, ...] = ("Veterinarians",)
    species_treated: tuple[str, ...] = ("Species Treated",)
    hospital_hours: tuple[str, ...] = ("Hospital Hours",)
    mission: tuple[str, ...] = ("Mission",)

    @property
    def sections(self) -> dict[str, tuple[str, ...]]:
        """Accepted card titles, keyed by the record field that the card populates."""
        names = ("veterinarians", "species_treated", "hospital_hours", "mission")
        return {name: getattr(self, name) for name in names}

    @property
    def titles(self) -> list[str]:
        return [title for titles in self.sections.values() for title in titles]


@dataclass(frozen=True)
class WebLayout:
    """Layout of a generic web page. The defaults describe a simple article page."""

    # Column name -> selector of the element whose text populates the column.
    texts: Mapping[str, str] = field(
        default_factory=lambda: {
            "title": "title",
            "heading": "h1",
            "advert": "div.ad",
            "footer": "footer",
        }
    )
    # Column name -> regex whose first capture group populates the column.
    script_values: Mapping[str, str] = field(
        default_factory=lambda: {"script_value": r"track\(([0-9]+)\)"}
    )
    link_container: str = "nav"
    link: str = "a"


SEARCH_LAYOUT = SearchLayout()
DETAIL_LAYOUT = DetailLayout()
WEB_LAYOUT = WebLayout()
