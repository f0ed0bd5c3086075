"""Templates for common licence notices, grouped by licence family."""

# Phrases that introduce a licence; {} is the placeholder for the licence name.
NOTICE_PREFIXES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "This project is available under the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# The names and short identifiers of each family's licences.
LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "Apache": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "3-clause BSD License"),
    "ISC": ("ISC License", "ISC"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "EPL": ("Eclipse Public License", "EPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", "CC BY-SA", "CC BY-SA 4.0"),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC 4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "CC BY-NC-ND 4.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0", "Unlicense"),
}

# Distinctive sentences from the licence texts and their standard headers.
NOTICE_SENTENCES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {LICENCE_NAMES[family][0]} as published by the Free Software Foundation",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
}

# Suffixes that can follow a notice without changing its family.
NOTICE_SUFFIXES = (
    "",
    "",
    ", version 2",
    ", version 3",
    " or later",
    " 4.0 International License",
)

# Synthetic sentences that share vocabulary with licence notices but are not notices.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car",
    "The clinic is licensed under state law",
    "The album was released under a new label",
    "The museum is open to the general public free of charge",
    "She studied at MIT and now works on software",
    "The Apache web server was updated to version 2.0",
    "All seats are reserved and all rights are explained on arrival",
    "The commons were a place for creative work",
    "Permission to land was granted",
    "The gnu is an antelope",
)


def standard_templates() -> dict[str, list[str]]:
    """Return each family's templates: every prefix and name combination, plus its sentences."""
    return {
        family: [
            *(
                prefix.format(name)
                for name in LICENCE_NAMES.get(family, ())
                for prefix in NOTICE_PREFIXES
            ),
            *NOTICE_SENTENCES.get(family, ()),
        ]
        for family in LICENCE_NAMES | NOTICE_SENTENCES
    }
