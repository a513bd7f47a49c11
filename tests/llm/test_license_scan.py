"""Licences of a small made-up source tree."""

from __future__ import annotations

from reelhouse.llm.license_scan import TEXTS, license_of_files


def test_statements_and_inheritance(spark):
    rows = [
        ("a/LICENSE", "Some project\nReleased under the MIT License."), ("a/x.py", "code"), ("a/b/c/y.py", None),
        ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("a/d/COPYING.txt", "licensed under the GNU General Public License, version 3"),
        ("a/d/e/f.c", "int main"), ("ab/g.c", "a licence to talk about other things entirely"), ("top.c", ""), (None, "text"), ("a/x.py", "code"),
    ]
    files = spark.createDataFrame([(p, t, 7) for p, t in rows], "path string, text string, license int")
    found = [(str(r.path), r.license, r.inherited_from) for r in license_of_files(files).collect()]
    assert sorted(found, key=str) == sorted(
        [
            ("a/LICENSE", "MIT", None), ("a/x.py", "MIT", "a"), ("a/x.py", "MIT", "a"), ("a/b/c/y.py", "MIT", "a"), ("a/b/z.py", "Apache-2.0", None),
            ("a/d/COPYING.txt", "GPL-3.0", None), ("a/d/e/f.c", "GPL-3.0", "a/d"), ("ab/g.c", None, None), ("top.c", None, None), ("None", None, None),
        ],
        key=str,
    )
    assert license_of_files(files.limit(0)).collect() == []


def test_close_licenses_are_told_apart(spark):
    bsd = "\n".join(f" * {line}" for line in TEXTS["BSD-2-Clause"].split("\n"))
    gpl = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
        "# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version."
    )
    expected = {
        "licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "Released under the ISC License": "ISC",
        "Released under the Example License": None,
        "Licensed under the GNU General Public License, version 7": None,
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD-3-Clause",
        gpl.format("", 2): "GPL-2.0", gpl.format("", 3): "GPL-3.0", gpl.format("Lesser ", "2.1"): "LGPL-2.1", bsd: "BSD-2-Clause",
    }
    files = spark.createDataFrame([(f"{i}.c", text) for i, text in enumerate(expected)], "path string, text string")
    found = {row.path: row.license for row in license_of_files(files).collect()}
    assert found == {f"{i}.c": license for i, license in enumerate(expected.values())}


def test_whole_license_files(spark):
    mine = "Copyright (c) 2020 A. Person\n\n"
    terms = "All rights reserved. Nobody may copy, change or sell this software without a written license from Example Ltd."
    rows = [(f"{name}/LICENSE", mine + " ".join(text.split())) for name, text in TEXTS.items()] + [("own/LICENSE", terms)]
    found = {row.path: row.license for row in license_of_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{name}/LICENSE": name for name in TEXTS} | {"own/LICENSE": None}


def test_unknown_license_hides_those_above(spark):
    rows = [
        ("LICENSE", "Released under the MIT License"), ("a.c", "code"), ("third_party/x/LICENSE", "All rights reserved by Example Ltd."),
        ("third_party/x/b.c", "code"), ("third_party/x/deep/c.c", "code"), ("third_party/y/NOTICE", "With parts by A. Person"), ("third_party/y/d.c", ""),
    ]
    found = {row.path: row.license for row in license_of_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path for path, license in found.items() if license is None} == {path for path, _ in rows if path.startswith("third_party/x/")}
    assert {license for license in found.values() if license} == {"MIT"}
