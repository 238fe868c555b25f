"""Default game rules.

Every operator takes these as parameters; the defaults below are the values
the reports have always used.  Values that must match the established report
definitions are written out plainly.
"""

from __future__ import annotations

# Queue id of ranked games.
RANKED_QUEUE_ID = 1100

# Patch the reports describe by default, and the suffix appended to the
# "major.minor" part of a game version to name its patch.
CURRENT_PATCH = "31.10.1"
PREVIOUS_PATCH = "31.9.1"
PATCH_SUFFIX = ".1"
PATCH_PATTERN = r"\d+\.\d+"

# A placement at or better than this counts as "top four"; 1 is a win.
TOP_PLACEMENT = 4
WIN_PLACEMENT = 1

# Report names of the two Akali variants, keyed by the id text after the last "_".
CHAMPION_ALIASES = {
    "Akali": "K/DA Akali",
    "TrueDamage": "True Damage Akali",
}

# Shop cost of each champion rarity code; any other code is kept as the cost.
RARITY_COSTS = {0: 1, 1: 2, 2: 3, 6: 5}

# Trait style labels of codes 0 to 4, in code order.
STYLE_LABELS = ("No style", "Bronze", "Silver", "Gold", "Prismatic")
# Label of any other or missing style code.
UNKNOWN_STYLE = "-"
# Label of a trait that is on the board but not active.
INACTIVE_STYLE = "No style"

# Display names of items that are not real equipment.
EMPTY_BAG = "Empty Bag"
UNSTABLE_CONCOCTION = "Unstable Concoction"

# Support item names, spelled exactly as the item classifier lists them.
SUPPORT_ITEMS = (
    "Aegis of the Legion",
    "Zephyr",
    "Zeke's Herald",
    "Locket of the Iron Solari",
    "Shroud of Stillness",
    "Obsidian cleaver",
    "Chalice of Power",
    "Bashee's Veil",
    "Virtue of the Martyr",
    "Randuin's Omen",
    "Zz'Rot Portal",
    "Needlessly Big Gem",
)
SUPPORT_ITEM_TYPE = "Support Item"

# Item type by id prefix (the first two "_"-separated tokens), first match wins.
ITEM_TYPE_BY_PREFIX = (
    ("TFT_Item", "Normal Item"),
    ("TFT5_Item", "Radiant Item"),
    ("TFT7_Item", "Shimmerscale Item"),
    ("TFT4_Item", "Ornn Item"),
    ("TFT9_Item", "Ornn Item"),
    ("TFT10_Item", "Emblem"),
)
OTHER_ITEM_TYPE = "Other"

# Top items per champion, and the equip count an item must exceed to be listed.
TOP_ITEMS_PER_CHAMPION = 3
MIN_EQUIP_COUNT_EXCLUSIVE = 3

# Ladder discovery: region, tiers read, and matches listed per player.
LADDER_REGION = "NA1"
LADDER_TIERS = ("challenger", "grandmaster")
HISTORY_LIMIT = 20

# Fetch outcomes by HTTP status; any status not listed is fatal.
USE_STATUSES = (200,)
SKIP_STATUSES = (403,)
RETRY_STATUSES = (429, 500)

# Lake retention in days.
RETENTION_DAYS = 30

# Asset kinds in a catalog.
ASSET_KINDS = ("champion", "item", "trait", "augment")
