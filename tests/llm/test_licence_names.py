"""Licences with similar names are told apart, and token counts survive odd texts.

All texts are invented for these tests, but for the usual licence notices.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from farelens.llm import licenses, token_counts

AGPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
GPL_HEADER = AGPL_HEADER.replace("Affero ", "")
LGPL_HEADER = GPL_HEADER.replace("program", "library").replace("General", "Lesser General")
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
MIT_HEADER = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
ISC_OPENING = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
UNLICENSE_OPENING = "This is free and unencumbered software released into the public domain."
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."

CASES = {
    AGPL_HEADER: ["AGPL"], GPL_HEADER: ["GPL"], LGPL_HEADER: ["LGPL"], MPL_HEADER: ["MPL"], APACHE_HEADER: ["Apache"],
    MIT_HEADER: ["MIT"], ISC_OPENING: [], UNLICENSE_OPENING: [],
    "Licensed under the Eclipse Public License 2.0.": [],
    CC.format(""): ["CC-BY"], CC.format("-NonCommercial"): ["CC-BY-NC"], CC.format("-ShareAlike"): ["CC-BY-SA"],
    CC.format("-NoDerivatives"): [], CC.format("-NonCommercial-NoDerivatives"): [], CC.format("-NonCommercial-ShareAlike"): [],
    "Licensed under CC BY-ND 4.0.": [], "Licensed under CC BY-NC-ND 4.0.": [], "Licensed under CC BY-NC-SA 4.0.": [],
    "Released under CC0 1.0 Universal.": ["CC0"],
    "SPDX-License-Identifier: Apache-2.0": ["Apache"], "# SPDX-License-Identifier: MIT": ["MIT"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"], "SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL"], "SPDX-License-Identifier: EPL-2.0": [],
    "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL"], "SPDX-License-Identifier: MPL-2.0": ["MPL"],
}


def test_similar_names_are_told_apart(spark):
    draw = random.Random(7)

    def sentence(n):
        return " ".join(f"w{draw.randrange(400)}" for _ in range(n))

    model = licenses.learn_licenses([sentence(12) for _ in range(200)])
    texts = [f"{sentence(20)}\n\n{notice}\n\n{sentence(20)}" for notice in CASES]
    docs = spark.createDataFrame(list(enumerate([*CASES, *texts])), "doc_id int, text string")
    found = licenses.find_licenses(docs, model).select("doc_id", F.inline("licenses")).collect()
    got = [sorted({r.family for r in found if r.doc_id == i} - {licenses.UNKNOWN}) for i in range(2 * len(CASES))]
    wrong = [(text[:70], g, w) for text, g, w in zip([*CASES] * 2, got, [*CASES.values()] * 2, strict=True) if g != w]
    assert not wrong


def test_tokens_of_very_long_white_space(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, token_counts.RANKS_FILE)
    with open(path, "rb") as file:
        encoding = token_counts._encoding(file.read())

    def plain(text):
        return len(encoding.encode_ordinary(text))

    # Runs that the pattern still manages have the same count either way.
    for space in (" ", "\n", " \n", "\t ", " \xa0"):
        text = f"a{space * 75_000} b{space * 60_000}"
        assert token_counts.count_tokens(encoding, text) == plain(text)
    docs = spark.createDataFrame([("x" + " " * 5_000_000 + "y",), ("\n" * 1_000_000,), (None,)], "text string")
    counts = sorted(r.n_tokens for r in token_counts.with_token_counts(docs, path).select("n_tokens").collect())
    # Runs of this length are made of whole groups of 1,024 characters.
    newlines = plain("\n" * 1024) * (1_000_000 // 1024) + plain("\n" * (1_000_000 % 1024))
    spaces = plain(" " * 1024) * (4_999_999 // 1024) + plain(" " * (4_999_999 % 1024))
    assert counts == sorted([0, newlines, spaces + plain("x") + plain(" y")])
