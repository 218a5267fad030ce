"""Notices and texts of common licences, by SPDX identifier.

The wording is that of the licences themselves and of the notices that their
publishers ask for; several forms may stand for one licence.
"""

#: The clauses that the BSD licences share, with places for their numbers, and the one that only some have.
BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: {} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. {} Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""
NO_ENDORSEMENT = """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""

NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version."""),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3 or later."),
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or
        (at your option) any later version."""),
    ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2 or later."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version."""),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
        License, or (at your option) any later version."""),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version."""),
    ("BSD-2-Clause", BSD_CLAUSES.format("", "")),
    ("BSD-2-Clause", BSD_CLAUSES.format("1.", "2.")),
    ("BSD-3-Clause", BSD_CLAUSES.format("", "") + NO_ENDORSEMENT),
    ("BSD-3-Clause", BSD_CLAUSES.format("1.", "2.") + " 3." + NO_ENDORSEMENT),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

#: Words that tell a licence from others with nearly the same wording, as regular expressions. A match holds all of them.
MARKS = {
    "AGPL-3.0": (r"affero general public license version 3(?! or\b)",),
    "AGPL-3.0-or-later": ("affero general public license", "version 3( of the license)? or", "later"),
    "Apache-2.0": ("apache license version 2 0",),
    "BSD-2-Clause": (r"provided with the distribution(?!( 3)? (neither|the name|all advertising)\b)",),
    "BSD-3-Clause": (r"provided with the distribution(?!( 3)? all advertising\b)", "endorse or promote products"),
    "GPL-2.0": (r"gnu general public license version 2(?! or\b| 1\b)",),
    "GPL-2.0-or-later": ("gnu general public license", "version 2( of the license)? or", "later"),
    "GPL-3.0": (r"gnu general public license version 3(?! or\b)",),
    "GPL-3.0-or-later": ("gnu general public license", "version 3( of the license)? or", "later"),
    "LGPL-2.1": (r"lesser general public license version 2 1(?! or\b)",),
    "LGPL-2.1-or-later": ("lesser general public license", "version 2 1( of the license)? or", "later"),
    "LGPL-3.0": (r"lesser general public license version 3(?! or\b)",),
    "LGPL-3.0-or-later": ("lesser general public license", "version 3( of the license)? or", "later"),
    "MPL-2.0": ("mozilla public license v 2 0",),
}
