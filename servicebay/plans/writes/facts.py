"""Encode tables, requests and rules as inputs for `operators.serial`.

Each row contributes facts: a vehicle contributes "vehicle ABC-1234" and "reference to customer
1001". A foreign key then requires a fact to be present; a unique key, or a delete restricted by
references, requires one to be absent. A row's facts are split across two slots, because a profile
update replaces only some of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    struct,
)

from servicebay.functions.logic import all_null, all_not_null
from servicebay.operators.joins import union_all, with_membership
from servicebay.operators.rules import Check, Reference, Rule, Unique
from servicebay.plans.quality import references as to
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.writes.deletes import (
    PARENT_BY_DELETE_KIND,
    get_referencing_foreign_keys,
)
from servicebay.plans.writes.inserts import TARGET_TABLES, get_insert_rules
from servicebay.plans.writes.orders import get_receipt_rules
from servicebay.sources.requests import PROFILE_COLUMNS
from servicebay.sources.schema import TABLES

TABLE_BY_UPDATE_KIND = {"update_employee": "employees", "update_customer": "customers"}
REFERENCED_KEYS = (
    *PARENT_BY_DELETE_KIND.values(),
    to.SERVICE_CENTER,
    to.EMPLOYEE_NAME,
    to.PART_NAME,
    to.MAKER,
    to.ORDER,
)

PROFILE_SLOT, OTHER_SLOT = SLOTS = ("profile", "other")


@dataclass(frozen=True, eq=False)
class Precondition:
    """A condition that requests matching `when` must satisfy.

    If `wanted` is true, at least one of `facts` must be present; otherwise all must be absent.
    `own` lists the facts of the request's own row, which don't count as conflicts.
    """

    rule: str | Column
    facts: Sequence[Column]
    wanted: bool
    when: Column | bool = True
    own: Sequence[Column] = ()

    def terms(self, rank: int) -> list[Column]:
        """Return one struct per fact, null where the condition doesn't apply."""
        shared_fields = {"rank": rank, "rule": self.rule, "wanted": self.wanted}

        def build_term(fact: Column, weight: int) -> Column:
            values = shared_fields | {"fact": fact, "weight": weight}
            fields = [lit(value).alias(name) for name, value in values.items()]
            return F.when(lit(self.when), struct(*fields))

        return [build_term(fact, 1) for fact in self.facts] + [
            build_term(fact, -1) for fact in self.own
        ]


class ConstraintFacts:
    """Builds the three `find_first_failures` inputs from parsed `writes` by kind and `deletes`."""

    def __init__(
        self, ruleset: ValidationRules, writes: dict[str, DataFrame], deletes: DataFrame
    ):
        self._book = ruleset
        self._writes = writes
        self._deletes = deletes
        self._insert_rules = {
            kind: get_insert_rules(ruleset, kind) for kind in TARGET_TABLES
        }
        self._held: dict[str, dict[str, list[Column]]] = {}
        for parent in REFERENCED_KEYS:
            self._hold(parent.table, parent.name, parent.columns, parent.applies)
        for kind in PARENT_BY_DELETE_KIND:
            for fk in get_referencing_foreign_keys(kind, to.RESTRICT):
                self._hold(fk.table, f"reference to {fk.parent.name}", fk.columns)
        for kind, table in TARGET_TABLES.items():
            for rule in self._insert_rules[kind]:
                if isinstance(rule, Unique):
                    self._hold(
                        table,
                        _get_unique_constraint_name(kind, rule),
                        rule.columns,
                        rule.competes,
                    )
        self._hold("customers", "email", ["email_address"])
        self._hold("customers", "own email", ["id", "email_address"])
        self._hold(
            "employees",
            "employment",
            ["id"],
            ~all_null(["starting_date", "compensation"]),
        )

    def state(self) -> DataFrame:
        """Return the facts of the stored rows. Rows that no request can change need no slot."""
        mutable_tables = {target.table for target in PARENT_BY_DELETE_KIND.values()}
        frames = []
        for table in self._held:
            facts = self._book.db[table].select(self._slots(table))
            frames.append(facts if table in mutable_tables else facts.drop("slot"))
        return union_all(frames)

    def effects(self) -> DataFrame:
        """Return the slot changes of each request.

        An insert populates its row's slots, an update overwrites one, and a delete clears both.
        """
        frames = []
        for kind, table in TARGET_TABLES.items():
            frames.append(self._writes[kind].select("request_id", self._slots(table)))
        for kind, table in TABLE_BY_UPDATE_KIND.items():
            frames.append(
                self._writes[kind].select(
                    "request_id", self._slots(table, PROFILE_SLOT)
                )
            )
        for kind, target in PARENT_BY_DELETE_KIND.items():
            slots = explode(
                array(
                    *(_encode_slot_fact(target.table, slot, "row_id") for slot in SLOTS)
                )
            )
            requests = self._deletes.where(col("kind") == kind)
            frames.append(requests.select("request_id", slots.alias("slot")))
        return union_all(frames)

    def conditions(self) -> DataFrame:
        """Return one row per request and applicable precondition term."""
        db = self._book.db
        preconditions = {
            kind: _convert_rules_to_preconditions(rules, kind)
            for kind, rules in self._insert_rules.items()
        }
        preconditions["receive_order"] = _convert_rules_to_preconditions(
            get_receipt_rules(db["part_orders"])
        )
        preconditions |= _build_update_conditions(self._book)
        preconditions |= {
            kind: _build_delete_conditions(kind) for kind in PARENT_BY_DELETE_KIND
        }

        centers = to.SERVICE_CENTER.values(db, "row_id")
        deletes = with_membership(self._deletes, centers, "is_center")
        requests = self._writes | {
            kind: deletes.where(col("kind") == kind) for kind in PARENT_BY_DELETE_KIND
        }

        def explode_terms(kind: str) -> DataFrame:
            terms = [
                term
                for rank, condition in enumerate(preconditions[kind])
                for term in condition.terms(rank)
            ]
            return requests[kind].select("request_id", inline(array(*terms)))

        return union_all(map(explode_terms, preconditions)).where(isnotnull("rank"))

    def _hold(
        self, table: str, name: str, columns: Sequence[str], when: Column | bool = True
    ) -> None:
        is_profile_fact = table in TABLE_BY_UPDATE_KIND.values() and set(columns) & set(
            PROFILE_COLUMNS
        )
        slots = self._held.setdefault(table, {})
        facts = slots.setdefault(PROFILE_SLOT if is_profile_fact else OTHER_SLOT, [])
        facts.append(F.when(lit(when), _encode_fact(name, *columns)))

    def _slots(self, table: str, only_slot: str | None = None) -> Column:
        """Build an expression that explodes each table row into (`slot`, `facts`) rows."""
        key = TABLES[table].key[0]
        slots = [
            struct(
                _encode_slot_fact(table, slot, key).alias("slot"),
                array(*facts).alias("facts"),
            )
            for slot, facts in self._held[table].items()
            if only_slot in (None, slot)
        ]
        return inline(array(*slots))


def _encode_fact(name: str, *columns: str) -> Column:
    """Encode a fact as a collision-free string of column values, or null if any value is null."""
    values = [
        concat(length(column).cast("string"), lit(":"), column) for column in columns
    ]
    return concat(lit(f"{name}|"), *values)


def _encode_slot_fact(table: str, slot: str, key: str) -> Column:
    return _encode_fact(f"{table} {slot}", key)


def _get_unique_constraint_name(kind: str, rule: Unique) -> str:
    return " ".join([TARGET_TABLES[kind], *rule.columns])


def _convert_rules_to_preconditions(
    rules: Sequence[Rule], insert_kind: str | None = None
) -> list[Precondition]:
    def convert_rule(rule: Rule) -> Precondition:
        if isinstance(rule, Check):
            unsatisfiable_fact = lit(None).cast("string")
            return Precondition(
                rule.name, [unsatisfiable_fact], wanted=True, when=rule.condition
            )
        if isinstance(rule, Reference):
            applies = rule.required or all_not_null(rule.columns)
            parent_fact = _encode_fact(rule.target, *rule.columns)
            return Precondition(rule.name, [parent_fact], wanted=True, when=applies)
        unique_fact = _encode_fact(
            _get_unique_constraint_name(insert_kind, rule), *rule.columns
        )
        return Precondition(rule.name, [unique_fact], wanted=False, when=rule.competes)

    return [convert_rule(rule) for rule in rules]


def _build_update_conditions(ruleset: ValidationRules) -> dict[str, list[Precondition]]:
    email = _encode_fact("email", "email_address")
    own_email = _encode_fact("own email", "id", "email_address")
    return {
        "update_employee": [
            Precondition(
                "unknown_id", [_encode_fact(to.EMPLOYEE.name, "id")], wanted=True
            ),
            *_convert_rules_to_preconditions(ruleset.staff_contact()),
            Precondition(
                "empty",
                [_encode_fact("employment", "id")],
                wanted=True,
                when=all_null(PROFILE_COLUMNS),
            ),
            *_convert_rules_to_preconditions(ruleset.passwords("employees")),
        ],
        "update_customer": [
            Precondition(
                "unknown_id", [_encode_fact(to.CUSTOMER.name, "id")], wanted=True
            ),
            *_convert_rules_to_preconditions(
                [*ruleset.customer_profile(), *ruleset.passwords("customers")]
            ),
            Precondition("duplicate_email", [email], wanted=False, own=[own_email]),
        ],
    }


def _build_delete_conditions(kind: str) -> list[Precondition]:
    def encode_reference(parent: to.ReferencedKey) -> Column:
        fact = _encode_fact(f"reference to {parent.name}", "row_id")
        return F.when(col("is_center"), fact) if parent == to.SERVICE_CENTER else fact

    parents = dict.fromkeys(
        fk.parent for fk in get_referencing_foreign_keys(kind, to.RESTRICT)
    )
    return [
        Precondition(
            "unknown_id",
            [_encode_fact(PARENT_BY_DELETE_KIND[kind].name, "row_id")],
            wanted=True,
        ),
        Precondition(
            "still_referenced",
            [encode_reference(parent) for parent in parents],
            wanted=False,
        ),
    ]
