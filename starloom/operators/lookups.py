"""Parent-key lookups, the flattened location hierarchy and the NOT IN append.

Joins are plain equi-joins with no strategy hints: adaptive execution broadcasts a parent
whose measured size is under the broadcast threshold and falls back to a sort-merge join
beyond it, and splits skewed join partitions (a bestseller product, a flagship store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys
from starloom.specs import EntitySpec, Parent


def _parent_side(parent_target: DataFrame, parent: Parent) -> DataFrame:
    return parent_target.select(
        F.col("id").alias("_parent_id"), F.col(parent.key).alias(parent.key)
    )


def lookup_parent_key(
    stg: DataFrame, parent_target: DataFrame, parent: Parent, how: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Add ``<parent>_key`` from every parent target row whose ``id`` equals the child's
    ``<parent>_id``, placed right after that column.

    ``how`` defaults from the parent's ``on_missing``: ``drop`` is an inner join (orphans
    and NULL references disappear), ``null`` and ``fail`` keep unmatched rows once with a
    NULL key; ``fail`` then fails the job on such a row unless ``strict`` is False.

    A NULL reference never matches, yet a shuffled outer join would hash every such row
    into one task (a fifth of all sales have no customer). The join therefore also keys on
    the reference again, replaced for a NULL reference by a hash of the row.
    """
    how = how or ("inner" if parent.on_missing == "drop" else "left")
    side = _parent_side(parent_target, parent)
    fk = F.col(parent.fk)
    spread = F.coalesce(fk, F.xxhash64(*[F.col(c) for c in stg.columns]))
    child = stg.withColumn("_child_spread", spread) if how != "inner" else stg
    cond = child[parent.fk] == side["_parent_id"]
    if how != "inner":
        # A second key equal to the reference where there is one, and the row's hash where it
        # is NULL, so that both keys together deal NULL references to all partitions.
        cond = cond & (child["_child_spread"] == side["_parent_id"])
    joined = child.join(side, cond, how)
    key = F.col(parent.key)
    if parent.on_missing == "fail" and strict:
        key = F.when(
            key.isNull(),
            F.raise_error(F.concat(
                F.lit(f"unresolved {parent.fk}: "), F.coalesce(fk.cast("string"), F.lit("NULL")),
            )),
        ).otherwise(key)
    cols = []
    for c in stg.columns:
        cols.append(F.col(c))
        if c == parent.fk:
            cols.append(key.alias(parent.key))
    return joined.select(*cols)


def full_parent_key(
    stg: DataFrame, parent_target: DataFrame, parent: Parent, refs_from: DataFrame | None = None
) -> DataFrame:
    """The full outer lookup: every child row with every matching parent key (NULL when
    none), plus one row per parent target row no child references, holding only its key.

    Built as a left lookup and an anti join of the parent against the distinct references,
    which equals the full outer join and, unlike it, lets adaptive execution split a hot
    reference or broadcast a small parent. ``refs_from`` is where the references are read
    (rows added by earlier full lookups of a chain reference nothing).
    """
    matched = lookup_parent_key(stg, parent_target, parent, how="left", strict=False)
    source = refs_from if refs_from is not None else stg
    refs = source.where(F.col(parent.fk).isNotNull()).select(F.col(parent.fk).alias("_ref")).distinct()
    side = _parent_side(parent_target, parent)
    orphans = side.join(refs, side["_parent_id"] == refs["_ref"], "left_anti")
    extra = orphans.select(
        *[(F.col(parent.key) if c == parent.key else F.lit(None).cast(matched.schema[c].dataType)).alias(c)
          for c in matched.columns]
    )
    return matched.unionByName(extra)


def lookup_dimension_keys(
    stg: DataFrame, spec: EntitySpec, parent_targets: dict, how: str | None = None
) -> DataFrame:
    """Resolve every parent of ``spec`` in turn (chained lookups).

    With ``how="full"`` the chain is the literal chain of full outer lookups: every parent
    row that no child references adds one row whose only non-NULL column is its key.
    ``how="left_nonstrict"`` keeps every child row, with a NULL key where nothing matches.
    """
    out = stg
    for p in spec.parents:
        if how == "full":
            out = full_parent_key(out, parent_targets[p.entity], p, refs_from=stg)
        elif how == "left_nonstrict":
            out = lookup_parent_key(out, parent_targets[p.entity], p, "left", strict=False)
        else:
            out = lookup_parent_key(out, parent_targets[p.entity], p, how)
    return out


def location_chain(
    sales: DataFrame, store: DataFrame, region: DataFrame, country: DataFrame
) -> DataFrame:
    """Every (sale, store, region, country) chain that resolves, by inner equi-joins from
    the sale up to its country; repeated ids multiply."""
    s = sales.select(F.col("id").alias("sales_id"), "store_id")
    st = store.select(F.col("id").alias("store_id"), "region_id")
    r = region.select(F.col("id").alias("region_id"), "country_id")
    c = country.select(F.col("id").alias("country_id"))
    return (
        s.join(st, "store_id").join(r, "region_id").join(c, "country_id")
        .select("sales_id", "store_id", "region_id", "country_id")
    )


def number_locations(chain: DataFrame) -> DataFrame:
    """``location_id`` numbering chains densely by sales, store, region and country id."""
    return assign_surrogate_keys(
        chain, "location_id", ["sales_id", "store_id", "region_id", "country_id"]
    )


def flatten_location_hierarchy(
    sales: DataFrame, store: DataFrame, region: DataFrame, country: DataFrame
) -> DataFrame:
    """One numbered location row per resolved sale chain (see :func:`location_chain`).

    For large inputs write the chain out first and number the written table, as the
    warehouse load does, so that a recomputed task sees the same row order.
    """
    return number_locations(location_chain(sales, store, region, country))


def add_missing_rows(candidates: DataFrame, existing: DataFrame, key: str = "id") -> DataFrame:
    """``existing`` plus the candidates whose key is NOT IN the existing keys, under SQL
    rules: nothing is added when an existing key is NULL, everything when ``existing`` is
    empty, and otherwise candidates with a NULL key are not added.

    The two facts that decide the case are one small aggregate; the append itself is a
    left anti join, which scales where Spark's null-aware anti join must broadcast.
    """
    stats = existing.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(key)).alias("k")).first()
    cand = candidates.select(*existing.columns)
    if stats["n"] == 0:
        added = cand
    elif stats["k"] < stats["n"]:
        added = cand.where(F.lit(False))
    else:
        ids = existing.select(F.col(key).alias("_existing_key")).where(F.col("_existing_key").isNotNull())
        added = (
            cand.where(F.col(key).isNotNull())
            .join(ids, F.col(key) == F.col("_existing_key"), "left_anti")
        )
    return existing.unionByName(added)
