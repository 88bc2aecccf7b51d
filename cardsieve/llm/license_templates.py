"""License name and notice templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a license.

    Attributes:
        label: License identifier reported for a match.
        text: License name or notice. Double braces mark key phrases, which must match word for word.
    """

    label: str
    text: str


# Standard names of the four most common license families.
NAMES = (
    Template("gpl", "{{GNU General Public License}}"),
    Template("apache", "{{Apache License}}"),
    Template("cc-by", "{{CC BY}}"),
    Template("mit", "{{MIT License}}"),
)

# Standard notices and opening sentences of public licenses, plus common licensing statements.
NOTICES = (
    Template("agpl", "under the terms of the {{GNU Affero General Public License}}"),
    Template("agpl", "{{SPDX-License-Identifier: AGPL}}"),
    Template("all-rights-reserved", "{{All rights reserved}}"),
    Template("apache-2.0", "Licensed under the {{Apache License, Version 2.0}}"),
    Template("apache-2.0", "{{apache.org/licenses/LICENSE-2.0}}"),
    Template("apache-2.0", "{{SPDX-License-Identifier: Apache-2.0}}"),
    Template(
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification, {{are permitted}} "
        "provided that the following conditions are met",
    ),
    Template("bsd", "{{SPDX-License-Identifier: BSD}}"),
    Template("cc-by", "licensed under a {{Creative Commons Attribution}}"),
    Template("cc-by", "{{creativecommons.org/licenses/by}}"),
    Template("cc-by-nc", "{{CC BY-NC}}"),
    Template("cc-by-nc", "{{Creative Commons Attribution-NonCommercial}}"),
    Template("cc-by-nd", "{{CC BY-ND}}"),
    Template("cc-by-sa", "{{CC BY-SA}}"),
    Template("cc-by-sa", "{{Creative Commons Attribution-ShareAlike}}"),
    Template("cc0", "{{CC0 1.0}} Universal"),
    Template(
        "gpl",
        "This program is {{free software}}: you can redistribute it and/or modify it under the terms of the "
        "{{GNU General Public}} License as published by the Free Software Foundation",
    ),
    Template("gpl", "{{SPDX-License-Identifier: GPL}}"),
    Template("gpl-2.0", "licensed under the {{GNU General Public License, version 2}}"),
    Template("gpl-3.0", "licensed under the {{GNU General Public License, version 3}}"),
    Template(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee is hereby granted}}",
    ),
    Template("lgpl", "under the terms of the {{GNU Lesser General Public License}}"),
    Template("lgpl", "{{SPDX-License-Identifier: LGPL}}"),
    Template(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {{without restriction}}',
    ),
    Template("mit", "{{SPDX-License-Identifier: MIT}}"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License}}",
    ),
    Template(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
)
