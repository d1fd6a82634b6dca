"""Short notices of common licence families, and other sentences that use the same words.

They train and confirm the licence scan.  Each family lists the wordings in
which its notice usually appears.
"""

FAMILIES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
        "Released under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "bsd": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under CC BY-SA 4.0.",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available under the terms of CC BY-NC-SA 4.0 for noncommercial use.",
    ),
    "proprietary": (
        "Copyright. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced or transmitted in any form without permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
}

OTHER = (
    "He lost his driving license after the accident.", "The license to fish in this river costs ten crowns.", "The new version 2.0 adds a search form.",
    "The Apache people live in the southwest.", "She studied at MIT for three years.", "The general public was not admitted.",
    "A public hearing on the terms is planned.", "The museum is free of charge on Sundays.", "Any person may apply for a copy of the form.",
    "The software was released in May.", "The source of the river lies in the hills.", "Creative work takes time.", "The commons were open to all the sheep.",
    "Their rights were reserved for the heirs.", "The foundation published a report.", "The work continues under the new director.",
    "Permission to land was granted.", "The following conditions apply to travellers.", "Version 3 of the plan was rejected.", "The file is on the table.",
    "Attribution of the painting is doubtful.", "The use of this road is prohibited.", "Conditions in the valley were harsh.", "Mozilla was a mascot.",
    "The confidential letter was copied by hand.", "International trade grew by 4.0 percent.", "It was distributed to the poor.",
)

#: Parts of words, in lower case.  Without any of them a paragraph shares too few word pairs with every notice above to be named.
MARKS = ("license", "under", "work", "2.0", "4.0", "cc", "public", "rights", "use", "software", "terms", "source", "form", "file", "copy",
         "bsd", "gpl", "can", "creative", "available", "any", "without", "transmitted", "strictly", "redistribut", "published", "provided",
         "program", "obtaining", "may", "hereby", "following", "v2", "unauthorized", "project", "permission", "governed")
