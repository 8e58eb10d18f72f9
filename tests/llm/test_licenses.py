"""Licences of official wordings, and inheritance from directories."""

from __future__ import annotations

import pytest

from claimscope.llm import licenses

GPL2_HEADER = """/*
 * frob - a program made up for this test
 * Copyright (C) 2019  A. Writer
 *
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */

int main(void) { return 0; }
"""
WORDINGS = {
    "a.c": (GPL2_HEADER, "GPL-2.0"),
    "b.c": (GPL2_HEADER.replace("version 2", "version 3"), "GPL-3.0"),
    "c.c": ("// SPDX-License-Identifier: MIT\n\nint x;", "MIT"),
    "d.py": ("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"),
    "e.py": ("# Copyright (c) Some Company. All rights reserved.\n# Licensed under the MIT License. See License.txt for details.\n\nx = 1", "MIT"),
    "f.js": ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */\nlet x", "MPL-2.0"),
    "g.go": ("// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\n\npackage g", "BSD-3-Clause"),
    "h.c": ("// SPDX-License-Identifier: GPL-2.0-or-later\nint y;", "GPL-2.0"),
    "i.txt": ("Copyright 2020 Some Company. All rights reserved.", "proprietary"),
    "j.txt": ("A driving license is needed here, and the fisherman asked for permission twice.", None),
    "k.c": ("// SPDX-License-Identifier: Zlib\nint z;", None),
    "l.txt": ("", None),
    "m.txt": (None, None),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(path, text, path) for path, (text, _) in WORDINGS.items()]
    for full in licenses.FULL_TEXTS.glob("*.txt"):
        rows.append((f"full/{full.stem}/COPYING", f"Copyright (c) 2021 A. Writer\n\n{full.read_text()}", "own"))
    files = spark.createDataFrame(rows, "path string, text string, file_id string")
    return {r.path: r for r in licenses.scan_licenses(files).collect()}


def test_official_headers_name_their_licence(found):
    assert {path: found[path].license for path in WORDINGS} == {path: name for path, (_, name) in WORDINGS.items()}


def test_whole_licence_files_name_their_licence(found):
    names = {path.split("/")[1]: r.license for path, r in found.items() if path.startswith("full/")}
    assert names and all(name == license for name, license in names.items())


def test_own_columns_stay(found):
    assert found["c.c"].file_id == "c.c" and found["full/MIT/COPYING"].file_id == "own"
