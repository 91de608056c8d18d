"""Default license names and standard notices used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label and its template text. Each ``[key phrase]`` must match word for word.

    The remaining words are fuzzy-matched. Text without brackets is treated as a single key phrase.
    """

    label: str
    text: str


# Three common phrasings that identify a license in a short notice.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Names, SPDX tags and opening sentences of widely used public licenses.
STANDARD_NOTICES = (
    LicenseTemplate("agpl-3", "[GNU Affero General Public License], version [3]"),
    LicenseTemplate("agpl-3", "SPDX-License-Identifier: AGPL-3.0"),
    LicenseTemplate(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License] as published by the Free "
        "Software Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("apache-2", "Apache License 2.0"),
    LicenseTemplate("apache-2", "Apache 2.0 License"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl-2", "[Eclipse Public License] v. [2.0]"),
    LicenseTemplate("gpl-2", "[GNU General Public License], [version 2]"),
    LicenseTemplate("gpl-2", "GNU General Public License v2"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate("gpl-3", "[GNU General Public License], [version 3]"),
    LicenseTemplate("gpl-3", "GNU General Public License v3"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted], provided that the above copyright notice and "
        "this permission notice appear in all copies",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction], including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("mpl-2", "[Mozilla Public License], v. [2.0]"),
    LicenseTemplate("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

DEFAULT_TEMPLATES = BASE_PHRASES + STANDARD_NOTICES
