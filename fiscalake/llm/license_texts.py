"""Labelled names and standard notice texts of widely used licences."""

# Short phrases that indicate terms of use.
KEY_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Licence names, which must match in full.
NAMES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "the Apache License"),
    ("apache-1.1", "the Apache License, Version 1.1"),
    ("apache-1.1", "The Apache Software License, Version 1.1"),
    ("apache-2.0", "the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Creative Commons Attribution Non-Commercial"),
    ("cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivs"),
    ("cc-by-nc-nd", "Creative Commons Attribution Non-Commercial No Derivatives"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-sa", "Creative Commons Attribution Non-Commercial Share Alike"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
    ("cc-by-nd", "Creative Commons Attribution No Derivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Creative Commons Attribution Share Alike"),
    ("cc0", "CC0 1.0 Universal"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("mit", "MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl-1.1", "Mozilla Public License Version 1.1"),
    ("mpl-2.0", "Mozilla Public License Version 2.0"),
)

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:"
)
_GPL_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation"
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)

# Licence notices, which allow fuzzy matches: (label, required exact phrase, notice text).
NOTICES = (
    (
        "apache-2.0",
        "Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at Unless required by applicable law or "
        'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License.",
    ),
    ("bsd", "with or without modification, are permitted", _BSD_GRANT),
    (
        "bsd-3-clause",
        "endorse or promote products derived from this software",
        f"{_BSD_GRANT} 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    ("gpl", "GNU General Public License", _GPL_GRANT),
    *(
        (
            f"gpl-{version}.0",
            f"GNU General Public License as published by the Free Software Foundation, either version {version}",
            f"{_GPL_GRANT}, either version {version} of the License, or (at your option) any later version.",
        )
        for version in (2, 3)
    ),
    (
        "isc",
        "for any purpose with or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("mit", "deal in the Software without restriction", _MIT_GRANT),
    (
        "mit",
        "sublicense, and/or sell copies",
        f"{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
        "to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "mpl-2.0",
        "Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "including commercial applications",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this "
        "software must not be misrepresented; you must not claim that you wrote the original software.",
    ),
)
