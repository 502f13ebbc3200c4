from logweave.llm import license_rules

CASES = {
    # Made-up documents around public licence notices.
    "Released under the MIT License.": ["MIT"],
    "Some words.\nLICENSED  under CC BY-NC 4.0.\nMore | words": ["CC-BY-NC-4.0"],
    "Licensed under CC BY 4.0. Released under the MIT License. Released under the MIT License.": ["CC-BY-4.0", "MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except\nin compliance with the License.': ["Apache-2.0"],
    'Licensed under the Apache License, Version 2.0 (the "License");': [],
    "The MIT License is short.": [],
    "Notes\nLicensed under CC BY 4.0.\n\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": ["CC-BY-4.0", "GPL-3.0-or-later"],
    "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must "
    "reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n"
    "3. Neither the name of Some Group nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.": ["BSD-3-Clause"],
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
    "either version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
    "either version 3 of the License, or (at your option) any later version.": ["AGPL-3.0-or-later"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "": [],
    "word " * 50_000 + ". Released under the MIT License.": ["MIT"],
}


def test_licenses(spark):
    docs = [(i, text, "x") for i, text in enumerate(CASES)] + [(99, None, "x")]
    got = license_rules.find_licenses(spark.createDataFrame(docs, "doc_id long, text string, ids string")).collect()
    assert {r.doc_id: r.licenses for r in got} == dict(enumerate(CASES.values())) | {99: []}
    assert next(r.n_sentences for r in got if r.doc_id == 2) == 3


def test_order_of_sentences_counts(spark):
    rules = {"X": [["one two.", "three."]], "Y": [["three."]]}
    docs = [(1, "One two. Holder 2020. Three."), (2, "Three. One two."), (3, "one two. three. three.")]
    got = license_rules.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), rules)
    assert {r.doc_id: r.licenses for r in got.collect()} == {1: ["X"], 2: ["Y"], 3: ["X", "Y"]}
