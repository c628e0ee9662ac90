"""Small edge-case tables with skewed keys: one hot key holds a third of each table.

All data is synthetic, including the deliberately corrupted numbers, text and JSON.
"""

import json
import math
import random
import unicodedata
from collections.abc import Sequence

from hemwise.catalog.materials import LAYERS, MATERIALS
from hemwise.schemas import (
    CRAWL_MEASURES,
    FEED_MEASURES,
    GARMENT_MEASURES,
    LIMB_MEASURES,
    T_SHIRTS,
    USER_MEASURES,
)
from tests import rows

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "　padded\xa0",
    'a "quoted", text',
    '"',
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "ends in a backslash\\",
    '\\"',
    "#hash",
    "null",
    "two  gaps ",
    "👕 emoji",
    unicodedata.normalize("NFD", T_SHIRTS),
)
_EDGE_CASE_NUMERIC_STRINGS = (
    " 52\xa0",
    "+52",
    "52.",
    "520e-1",
    "-52",
    "-0",
    "nan",
    "inf",
    "520",
    "20.5",
)
_NON_NUMERIC_STRINGS = (None, "", "52cm", "52,5", "52f", "５２")
_EDGE_CASE_VALUES = (None, 0.0, -1.0, math.nan, math.inf, 900.0, 38.0)
_EDGE_CASE_GENDERS = (None, "Male", "male ", "unisex")
_INVALID_JSON = (
    None,
    "",
    "see photo",
    "[]",
    "{}",
    "[{'a': 1}]",
    '[{"a": 1',
    '{"겉감": {}} x',
    "[1]",
)
_CATEGORIES = (T_SHIRTS, T_SHIRTS, "청바지", "셔츠")
_SIZES = ("90", "95", "100", "32", "M", "L")
_CHART_KEYS = (
    "가슴단면",
    "소매길이",
    "다리길이",
    "종아리단면",
    "종아리둘레",
    "Waist",
    'hem 1/2"',
    "a\n.b ",
    "",
)
_PRODUCTS, _USERS = 120, 150


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _RowGenerator(seed)
    return {
        "garment_feed": gen.with_copies([gen.pull(number) for number in range(900)]),
        "raw_garments": gen.shuffled([gen.line(number) for number in range(-5, 400)]),
        "size_charts": [gen.chart(number) for number in range(80)],
        "cloths": [gen.cloth(number) for number in range(90)],
        "cloth_infos": [gen.cloth_info(number) for number in range(0, 40, 2)],
        "cloth_sizes": [
            gen.pull(0) | {"cloth_size_id": number} for number in range(5, 60)
        ],
        "wearers": [gen.wearer(number) for number in range(40)],
        "app_users": [gen.user(number) for number in range(-2, _USERS - 10)],
        "user_sizes": gen.shuffled([gen.entry(number) for number in range(450)]),
        "fit_requests": gen.with_copies([gen.request(number) for number in range(900)]),
        "study_titles": [gen.study_title(number) for number in range(-7, 200)],
        "category_labels": [
            {"title": title, "label_id": label_id}
            for title, label_id in [
                (T_SHIRTS, 0),
                (T_SHIRTS, 7),
                ("청바지", 1001),
                ("청바지", 1001),
            ]
        ],
        "part": [
            {"p_partkey": key, "p_size": size}
            for key, size in enumerate([1, 3, None, 2**31 - 1])
        ],
    }


class _RowGenerator(random.Random):
    def mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, num_keys: int) -> int | None:
        return self.mostly(
            self.mostly(self.randrange(-2, num_keys), [None], 0.04), [1], 1 / 3
        )

    def cm(self, base_cm: float) -> float:
        return base_cm + self.randrange(-12, 13) / 2

    def shuffled(self, records: list[dict]) -> list[dict]:
        return self.sample(records, len(records))

    def with_copies(self, records: list[dict]) -> list[dict]:
        return self.shuffled(
            records + self.choices(records, k=len(records) // 10) + records[:1] * 50
        )

    def description(self) -> dict:
        return {
            "gender": self.mostly(self.choice(["male", "female"]), _EDGE_CASE_GENDERS),
            "category": self.mostly(
                self.choice(_CATEGORIES), [*EDGE_CASE_TEXTS, f" {T_SHIRTS}\t"]
            ),
            "size_label": self.mostly(
                self.choice(_SIZES), [None, "", " 95", "xl", "M(95)", "095"]
            ),
            "brand": self.mostly(
                self.choice(["Alder", "Birch", "Cedar", "Cedar "]), EDGE_CASE_TEXTS
            ),
        }

    def pull(self, number: int) -> dict:
        def generate_measure_string(name: str) -> str | None:
            valid_value = self.mostly(
                str(self.cm(48 if "width" in name else 96)), ["0"], 0.25
            )
            return self.mostly(
                self.mostly(valid_value, _EDGE_CASE_NUMERIC_STRINGS, 0.05),
                _NON_NUMERIC_STRINGS,
                0.01,
            )

        return rows.pull(
            self.key(500) or 0,
            product_id=self.key(_PRODUCTS),
            product_name=self.mostly(f"Style {self.randrange(3000)}", EDGE_CASE_TEXTS),
            fetched_at=rows.day(number / 10),
            **self.description(),
            **{name: generate_measure_string(name) for name in FEED_MEASURES},
        )

    def material(self) -> str | None:
        def generate_layer():
            names = self.sample(
                [*MATERIALS[:5], "대나무", f"{MATERIALS[0]} "], self.randrange(1, 5)
            )
            share = 100 / len(names)
            percentages = {
                name: self.mostly(share, ["80", "5%", None], 0.3) for name in names
            }
            return self.mostly(percentages, [None, "", {}, "mixed", [1]], 0.3)

        layers = {
            name: generate_layer() for name in self.sample([*LAYERS, "충전재"], 2)
        }
        return self.mostly(
            json.dumps(layers, ensure_ascii=self.random() < 0.3), _INVALID_JSON
        )

    def line(self, number: int) -> dict:
        measures = {
            name: self.mostly(
                self.mostly(self.cm(50), [0.0], 0.6), _EDGE_CASE_VALUES, 0.02
            )
            for name in CRAWL_MEASURES
        }
        return rows.line(
            number,
            product_key=self.key(_PRODUCTS),
            title=self.study_title(0)["title"],
            material=self.material(),
            crawled_at=rows.day(self.randrange(90)),
            **self.description(),
            **measures,
        )

    def chart(self, number: int) -> dict:
        def generate_size_entry():
            edge_case_cells = [None, " 52\xa0", "52cm", "-3", -3, 0, {"min": 1}, True]
            keys = self.sample(_CHART_KEYS, 3)
            cells = {
                key: self.mostly(self.cm(50), edge_case_cells, 0.4) for key in keys
            }
            label = self.mostly(self.choice(_SIZES), [95, 95.5, None], 0.3)
            return self.mostly({"사이즈": label, **cells}, [None, "S"])

        size_detail = json.dumps(
            [generate_size_entry() for _ in range(3)], ensure_ascii=self.random() < 0.3
        )
        return rows.chart(
            number,
            self.mostly(size_detail, _INVALID_JSON, 0.2),
            title=self.study_title(0)["title"],
            crawled_at=rows.day(self.randrange(9)),
            **self.description(),
        )

    def cloth(self, number: int) -> dict:
        foreign_keys = {"cloth_info_id": self.key(30), "cloth_size_id": self.key(50)}
        return {
            "cloth_id": number,
            "color": self.choice(EDGE_CASE_TEXTS),
            **foreign_keys,
        }

    def cloth_info(self, number: int) -> dict:
        attributes = {
            f"cloth_{name}": text for name, text in self.description().items()
        }
        return {
            "cloth_info_id": number,
            "cloth_name": self.choice(EDGE_CASE_TEXTS),
            **attributes,
        }

    def body(self, defaults: dict, measure_names: Sequence[str]) -> dict:
        return {
            name: self.mostly(self.cm(defaults[name]), _EDGE_CASE_VALUES, 0.06)
            for name in measure_names
        }

    def wearer(self, number: int) -> dict:
        return rows.wearer(
            number,
            sex=self.mostly(self.choice("mf"), [None, "M", "male"]),
            top_size=self.mostly(self.choice(_SIZES), [None, "95.0", " 95"], 0.2),
            bottom_size=self.mostly(self.choice(_SIZES), [None, "32.0"], 0.2),
            **self.body(rows.wearer(0), GARMENT_MEASURES + LIMB_MEASURES),
        )

    def user(self, number: int) -> dict:
        age = self.mostly(self.randrange(19, 60), [None, -1, 18, 60, 1990])
        return rows.user(number, gender=self.description()["gender"], age=age)

    def entry(self, number: int) -> dict:
        return rows.entry(
            number,
            user_id=self.key(_USERS),
            measured_at=rows.day(self.randrange(0, 100, 10)),
            **self.body(rows.entry(0), USER_MEASURES),
        )

    def request(self, number: int) -> dict:
        return rows.request(
            number,
            user_id=self.key(_USERS),
            product_id=self.key(_PRODUCTS + 10),
            bought_size=self.mostly(self.description()["size_label"], [None], 0.2),
            verdict=self.mostly(
                self.choice(["small", "fit", "fit", "large"]), [None, "Fit"]
            ),
            requested_at=rows.day(self.randrange(0, 180, 5)),
        )

    def study_title(self, number: int) -> dict:
        label_id, word = self.choice([(0, "tee"), (7, "jeans"), (1001, "coat")])
        return {
            "title_id": number,
            "title": self.mostly(
                f"{self.choice(['slim', 'wide', 'new'])} basic {word}", EDGE_CASE_TEXTS
            ),
            "label_id": self.mostly(label_id, [None, 7]),
        }
