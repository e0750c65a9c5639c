"""Similar addresses equal a search over all pairs, however the texts differ."""

from __future__ import annotations

import itertools
import random
import re

from lotledger.operators.similar_addresses import similar_addresses
from lotledger.sources.schemas import SCHEMAS

STREETS = ("ELM ST", "Elm  St", "ELMS ST", "LEM ST", "OAK AVE", "ÖLM ST", "ELM STREET", "", "E", "ELM ST 2", "ELM 2 ST")
NOTE = "gate behind the pump house, ask the keeper for the key and close it again"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def _text(row) -> str:
    _, _, number, directional, street, unit, city, *_ = row
    line = f"{number} {directional or ''} {street or ''}" + (f" {unit}" if unit and unit.strip(" ") else "")
    return re.sub("[ \t]+", " ", f"{line.strip(' ')} {city or ''}".upper()).strip(" ")


def test_equals_a_search_over_all_pairs(spark):
    pick = random.Random(7).choice
    lots = [
        (i, None, pick(("12", "12A", "21", None, "none")), pick((None, "N")), pick(STREETS), pick((None, None, "\t", NOTE, NOTE + "s")),
         pick(("Bayton", "BAYTOWN", None)), "CA", None)
        for i in range(300)
    ]
    texts = {r[0]: _text(r) for r in lots if r[2] and re.search("[0-9]", r[2])}
    near: dict[int, list[tuple[int, int]]] = {}
    for a, b in itertools.permutations(texts, 2):
        if re.findall("[0-9]+", texts[a]) == re.findall("[0-9]+", texts[b]) and (edits := _edits(texts[a], texts[b])) <= 2:
            near.setdefault(a, []).append((edits, b))
    want = {a: (len(found), min(found)[1], min(found)[0]) for a, found in near.items()}
    got = similar_addresses(spark.createDataFrame(lots, SCHEMAS["lot"])).collect()
    assert {r.lot_no: (r.similar_lots, r.nearest_lot_no, r.edits) for r in got} == want
    assert len(got) == len(want) > 100
    assert similar_addresses(spark.createDataFrame([], SCHEMAS["lot"])).count() == 0
