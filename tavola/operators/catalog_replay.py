"""Catalog calls applied one after another to the rows they concern.

The catalog's tables refer to each other, so whether a call is accepted and what it changes
depends on what earlier calls left. The tables below say which row each column names and what
becomes of a row when the one it names is deleted; ``CALLS`` says what each call writes.
"""

from __future__ import annotations

from decimal import Decimal

RESTRICT, CASCADE = "restrict", "cascade"

# Key columns of each table.
KEYS = {
    "types": ["mt_id"], "menus": ["menu_id"], "categories": ["cat_id"], "items": ["item_id"],
    "prices": ["item_id", "price"], "bundles": ["menu_id", "weight"], "extras": ["exitem_id"],
    "item_extras": ["item_id", "exitem_id"], "groups": ["selg_id"], "options": ["sel_id"],
    "pairs": ["selg_id", "sel_id"], "offers": ["item_id", "selg_id"],
}
# The table whose key each id column is.
OWNERS = {"mt_id": "types", "menu_id": "menus", "cat_id": "categories", "item_id": "items", "exitem_id": "extras",
          "selg_id": "groups", "sel_id": "options"}
# Columns that name rows of other tables: such a row can't be deleted, or takes the naming rows with it.
REFERENCES = {
    "menus": {"mt_id": RESTRICT}, "categories": {"menu_id": RESTRICT}, "items": {"cat_id": RESTRICT},
    "prices": {"item_id": CASCADE}, "bundles": {"menu_id": RESTRICT, "item_id": CASCADE},
    "item_extras": {"item_id": CASCADE, "exitem_id": RESTRICT}, "pairs": {"selg_id": CASCADE, "sel_id": CASCADE},
    "offers": {"item_id": CASCADE, "selg_id": CASCADE},
}

TEXTS = ["name", "description"]
ITEM_TEXTS = ["name", "subtitle", "description", "allergenes"]
# What each call does, to which table, and the columns it writes besides the key.
CALLS = {
    "insert_menu_type": ("insert", "types", ["name", "json_tag", "weighted"]),
    "update_menu_type": ("update", "types", ["name", "json_tag", "weighted"]),
    "delete_menu_type": ("delete", "types", []),
    "insert_menu": ("insert", "menus", ["mt_id", *TEXTS]),
    "update_menu": ("update", "menus", ["mt_id", *TEXTS]),
    "delete_menu": ("delete", "menus", []),
    "insert_nested_category": ("insert", "categories", ["menu_id", *TEXTS, "lft", "rgt", "weight"]),
    "update_nested_category": ("update", "categories", ["menu_id", *TEXTS, "lft", "rgt", "weight"]),
    "delete_nested_category": ("delete", "categories", []),
    "insert_item": ("insert", "items", ITEM_TEXTS),
    "update_item": ("update", "items", ITEM_TEXTS),
    "delete_item": ("delete", "items", []),
    "add_item_to_category": ("update", "items", ["cat_id"]),
    "remove_item_from_category": ("update", "items", ["cat_id"]),
    "insert_item_price": ("insert", "prices", ["price_name"]),
    "update_item_price": ("update", "prices", ["price_name"]),
    "delete_item_price": ("delete", "prices", []),
    "insert_weighted_menu": ("insert", "bundles", ["item_id"]),
    "delete_weigthed_menu": ("delete", "bundles", []),
    "insert_extra_item": ("insert", "extras", ["name", "price", "allergenes"]),
    "update_extra_item": ("update", "extras", ["name", "price", "allergenes"]),
    "delete_extra_item": ("delete", "extras", []),
    "add_extraitem_to_item": ("insert", "item_extras", []),
    "remove_extraitem_from_item": ("delete", "item_extras", []),
    "insert_selection_group": ("insert", "groups", ["name"]),
    "update_selection_group": ("update", "groups", ["name"]),
    "delete_selection_group": ("delete", "groups", []),
    "insert_selection": ("insert", "options", TEXTS),
    "update_selection": ("update", "options", TEXTS),
    "delete_selection": ("delete", "options", []),
    "add_selection_to_selectiongroup": ("insert", "pairs", []),
    "remove_selection_from_selectiongroup": ("delete", "pairs", []),
    "add_selectiongroup_to_item": ("insert", "offers", []),
    "remove_selectiongroup_from_item": ("delete", "offers", []),
}

Row = dict[str, str | None]


def money(text: str | None) -> str | None:
    return None if text is None else str(Decimal(text).quantize(Decimal("0.01")))


class Catalog:
    """The rows of linked catalog entries, by table and key. All values are text."""

    def __init__(self):
        self.rows: dict[str, dict[tuple, Row]] = {table: {} for table in KEYS}

    def put(self, table: str, row: Row) -> None:
        self.rows[table][tuple(row[column] for column in KEYS[table])] = row

    def _naming(self, table: str, row_id: str, rule: str) -> list[tuple[str, tuple]]:
        """Keys of the rows that name this one and follow ``rule`` when it is deleted."""
        return [(child, key) for child, columns in REFERENCES.items() for column, found in columns.items()
                if found == rule and OWNERS[column] == table
                for key, row in self.rows[child].items() if row.get(column) == row_id]

    def _refusal(self, verb: str, table: str, key: tuple, new: tuple, args: Row, written: set[str]) -> str | None:
        """Why a call cannot be applied to the catalog as it is now."""
        named = [column for column in REFERENCES.get(table, {}) if column in written and args.get(column)]
        if None in new or (verb != "insert" and key not in self.rows[table]) or any(
                (args[column],) not in self.rows[OWNERS[column]] for column in named):
            return "not_found"
        if (verb == "insert" or new != key) and new in self.rows[table]:
            return "duplicate"
        if verb == "delete" and OWNERS.get(KEYS[table][0]) == table and self._naming(table, key[0], RESTRICT):
            return "still_referenced"
        if verb == "insert" and table == "prices" and self._component(self.rows["items"][new[0],]):
            return "component_takes_no_price"
        if verb == "insert" and table == "bundles" and len(self._prices(args["item_id"])) != 1:
            return "bundle_needs_one_price"
        return None

    def apply(self, procedure: str, args: Row) -> tuple[str | None, list[tuple]]:
        """Apply a call; returns (why it is refused or None, changes for the warehouse)."""
        if procedure not in CALLS:
            return "unknown_call", []
        verb, table, columns = CALLS[procedure]
        args = {**args, "price": money(args.get("price"))}
        if procedure == "delete_weigthed_menu":
            args["weight"] = next((weight for (menu, weight), row in self.rows["bundles"].items()
                                   if menu == args.get("menu_id") and row["item_id"] == args.get("item_id")), None)
        new = tuple(args.get(column) for column in KEYS[table])
        key = (new[0], money(args.get("old_price"))) if procedure == "update_item_price" else new
        refusal = self._refusal(verb, table, key, new, args, {*KEYS[table], *columns})
        if refusal:
            return refusal, []
        old = dict(self.rows[table].get(key, {}))
        if verb == "delete":
            changes = self._changes(verb, table, args, old)
            if len(KEYS[table]) == 1:
                for child, child_key in self._naming(table, key[0], CASCADE):
                    del self.rows[child][child_key]
            del self.rows[table][key]
            return None, changes
        self.rows[table].pop(key, None)
        self.put(table, {**old, **dict(zip(KEYS[table], new)), **{column: args.get(column) for column in columns}})
        if procedure == "remove_item_from_category":
            return None, self._item("DELETE", args["item_id"], old, {}) if old.get("cat_id") else []
        if procedure == "add_item_to_category":
            return None, self._placed(args["item_id"])
        return None, self._changes(verb, table, args, old)

    def _menu_of(self, cat_id: str | None) -> str | None:
        return self.rows["categories"].get((cat_id,), {}).get("menu_id")

    def _component(self, item: Row) -> bool:
        """Whether the item stands in a menu of components, which have no prices of their own."""
        menu = self.rows["menus"].get((self._menu_of(item.get("cat_id")),), {})
        return self.rows["types"].get((menu.get("mt_id"),), {}).get("weighted") in ("1", "true")

    def _prices(self, item_id: str) -> list[Row]:
        return sorted((row for key, row in self.rows["prices"].items() if key[0] == item_id), key=lambda row: Decimal(row["price"]))

    def _item(self, action: str, item_id: str, item: Row, vals: Row) -> list[tuple]:
        """A change of an item in the dimension of its role."""
        target = "PROD_CUSTOM_ITEMS" if self._component(item) else "PROD_ITEMS"
        return [(action, target, {"original_item_id": item_id}, vals)]

    def _placed(self, item_id: str, prices: list[Row] | None = None) -> list[tuple]:
        """Inserts of an item that is offered: a component once, others by price."""
        item = self.rows["items"][item_id,]
        bundle_of = [row["menu_id"] for row in self.rows["bundles"].values() if row["item_id"] == item_id]
        if not item.get("cat_id") and not bundle_of:
            return []
        place = ({"original_cat_id": item["cat_id"], "original_menu_id": self._menu_of(item["cat_id"])} if item.get("cat_id")
                 else {"original_cat_id": "-1", "original_menu_id": min(bundle_of, key=int)})
        vals = {**{column: item.get(column) for column in ITEM_TEXTS}, **place}
        if self._component(item):
            return self._item("INSERT", item_id, item, vals)
        return [("INSERT", "PROD_ITEMS", {"original_item_id": item_id, "price": row["price"]},
                 {**vals, "price": row["price"], "price_name": row.get("price_name")})
                for row in prices or self._prices(item_id)]

    def _changes(self, verb: str, table: str, args: Row, old: Row) -> list[tuple]:
        """What the warehouse has to learn of an accepted call: (action, target, key, values)."""
        action, item_id = verb.upper(), args.get("item_id")
        if table == "items":
            return [] if verb == "insert" else self._item(action, item_id, old, {column: args.get(column) for column in ITEM_TEXTS})
        if table == "prices" and verb == "insert":
            return self._placed(item_id, [self.rows["prices"][item_id, args["price"]]])
        if table == "prices":
            return [(action, "PROD_ITEMS", {"original_item_id": item_id, "price": old["price"]},
                     {"price": args["price"], "price_name": args.get("price_name")})]
        if table == "bundles":
            return self._placed(item_id) if verb == "insert" else [(action, "PROD_ITEMS", {"original_item_id": item_id}, {})]
        if table in ("types", "groups", "options") and verb == "insert" or table in ("offers", "item_extras"):
            return []
        target, key, names = {
            "types": ("PROD_MENUS", ["mt_id"], {"name": "mt_name"}),
            "menus": ("PROD_MENUS", ["menu_id"], {"name": "menu_name", "description": "menu_description", "mt_id": "original_mt_id"}),
            "categories": ("PROD_CATEGORIES", ["cat_id"], {
                "name": "name", "description": "description", "lft": "lft", "rgt": "rgt", "menu_id": "original_menu_id"}),
            "extras": ("DIM_EXTRA_ITEMS", ["exitem_id"], {"name": "name", "price": "price", "allergenes": "allergenes"}),
            "groups": ("DIM_SELECTIONS", ["selg_id"], {"name": "selg_name"}),
            "options": ("DIM_SELECTIONS", ["sel_id"], {"name": "sel_name", "description": "sel_description"}),
            "pairs": ("DIM_SELECTIONS", ["selg_id", "sel_id"], {}),
        }[table]
        vals = {name: args.get(column) for column, name in names.items()}
        if table == "menus" and verb != "delete":
            vals["mt_name"] = self.rows["types"].get((args.get("mt_id"),), {}).get("name")
        if table == "pairs" and verb == "insert":
            option = self.rows["options"][args["sel_id"],]
            vals = {"selg_name": self.rows["groups"][args["selg_id"],]["name"], "sel_name": option["name"],
                    "sel_description": option.get("description")}
        return [(action, target, {f"original_{column}": args[column] for column in key}, vals)]
