"""License notices found by any of their paragraphs, and checked against every block and template."""

import re

from wattframe.llm.licenses import CONTAINMENT, TEMPLATES, notices, scan_licenses

WARRANTY = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
            "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")
CONDITIONS = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
              "following disclaimer.")
PROSE = "The river is wide here, and any boat of this kind is provided with a copy of the map. "


def test_later_paragraphs_give_their_label(spark):
    docs = [(1, PROSE * 9 + WARRANTY), (2, CONDITIONS), (3, PROSE * 40), (4, None)]
    found = {r.doc_id: (r.labels, r.base_labels) for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: ("mit", ""), 2: ("bsd", ""), 3: ("", ""), 4: ("", "")}


def test_join_finds_what_comparing_all_blocks_and_templates_finds(spark):
    texts = [PROSE * (k % 4) + " ".join(t.split()[k % 3:]) + " " + PROSE for k, t in enumerate(TEMPLATES)] + ["", PROSE]
    found = {(r.doc_id, r.first, r.label, round(r.share, 9)) for r in notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    step, expected = max(len(t.split()) for t in TEMPLATES), set()
    for doc, text in enumerate(texts):
        words = re.findall("[a-z0-9]+", text.lower())
        for first in range(0, len(words), step):
            block = set(words[first:first + 2 * step])
            for template, label in TEMPLATES.items():
                wanted = set(template.split())
                share = len(block & wanted) / len(wanted)
                if share >= CONTAINMENT:
                    expected.add((doc, first, label, round(share, 9)))
    assert found == expected and len(found) > len(TEMPLATES) / 2
