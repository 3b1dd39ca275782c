"""Licence statements to look for: short forms, source headers, tags, and what begins or marks whole licence texts.

``BSD`` stands for the sentence with which several licences begin, where no conditions follow."""

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
_TWO_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
    "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_ASF = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the "
    "NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
    "licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0"
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
    "Public License as published by the Free Software Foundation, either version {1} of the License, or (at "
    "your option) any later version."
)
_CC = {"CC-BY-4.0": "BY", "CC-BY-SA-4.0": "BY-SA", "CC-BY-NC-4.0": "BY-NC", "CC-BY-ND-4.0": "BY-ND", "CC-BY-NC-SA-4.0": "BY-NC-SA", "CC-BY-NC-ND-4.0": "BY-NC-ND"}

_TITLES = {
    "MIT": "MIT License", "Apache-2.0": "Apache License, Version 2.0", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License", "MPL-2.0": "Mozilla Public License, version 2.0", "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3", "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
}
_FORMS = ("Released under the {0}.", "Licensed under the {0}.", "This project is licensed under the terms of the {0}.", "This work is licensed under the {0}.")
_TAGS = (*_TITLES, *_CC, "LGPL-2.1", "CC0-1.0", "Unlicense", "MIT OR Apache-2.0", "Apache-2.0 OR MIT")

TEMPLATES: list[tuple[str, str]] = [
    *[(name, form.format(title)) for name, title in _TITLES.items() for form in _FORMS],
    *[(tag, f"SPDX-License-Identifier: {tag}") for tag in _TAGS],
    ("MIT", _PERMISSION),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", _ASF),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("GPL-3.0", _GNU.format("General", 3)),
    ("GPL-2.0", _GNU.format("General", 2)),
    ("LGPL-3.0", _GNU.format("Lesser General", 3)),
    ("AGPL-3.0", _GNU.format("Affero General", 3)),
    ("BSD", _BSD),
    ("BSD-2-Clause", f"{_BSD}: {_TWO_CLAUSES}"),
    ("BSD-3-Clause", f"{_BSD}: {_TWO_CLAUSES} {_THIRD_CLAUSE}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("proprietary", "Copyright. All rights reserved."),
    ("proprietary", "All rights reserved."),
    *[(name, f"Licensed under CC {terms} 4.0.") for name, terms in _CC.items()],
    *[(name, f"This work is licensed under CC {terms} 4.0.") for name, terms in _CC.items()],
]
