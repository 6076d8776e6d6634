"""Reference SQL stating what the warehouse jobs return, for tests.

Each constant is standalone SQL over the source tables registered as views under their
own names (``country_lu``, ``sales_trxn`` ...). Load times are the jobs' fixed load time.
"""

from __future__ import annotations

T = "TIMESTAMP '2025-01-01 00:00:00'"

_COUNTRY_T = """country_t as (
  select row_number() over (order by id nulls first, country_desc nulls first) as country_key,
         id, country_desc
  from country_lu)"""
_REGION_T = """region_t as (
  select row_number() over (order by r.id nulls first, r.country_id nulls first,
                                     c.country_key nulls first, r.region_desc nulls first) as region_key,
         r.id, r.country_id, c.country_key, r.region_desc
  from region_lu r join country_t c on c.id = r.country_id)"""
_STORE_T = """store_t as (
  select row_number() over (order by s.id nulls first, s.region_id nulls first,
                                     r.region_key nulls first, s.store_desc nulls first) as store_key,
         s.id, s.region_id, r.region_key, s.store_desc
  from store_lu s join region_t r on r.id = s.region_id)"""
_CATEGORY_T = """category_t as (
  select row_number() over (order by id nulls first, category_desc nulls first) as category_key,
         id, category_desc
  from category_lu)"""
_SUBCATEGORY_T = """subcategory_t as (
  select row_number() over (order by s.id nulls first, s.category_id nulls first,
                                     c.category_key nulls first, s.subcategory_desc nulls first) as subcategory_key,
         s.id, s.category_id, c.category_key, s.subcategory_desc
  from subcategory_lu s join category_t c on c.id = s.category_id)"""
_PRODUCT_T = """product_t as (
  select row_number() over (order by p.id nulls first, p.subcategory_id nulls first,
                                     s.subcategory_key nulls first, p.product_desc nulls first) as product_key,
         p.id, p.subcategory_id, s.subcategory_key, p.product_desc
  from product_lu p join subcategory_t s on s.id = p.subcategory_id)"""
_CUSTOMER_T = """customer_t as (
  select row_number() over (order by id nulls first, customer_first_name nulls first,
                                     customer_middle_name nulls first, customer_last_name nulls first,
                                     customer_address nulls first) as customer_key,
         id, customer_first_name, customer_middle_name, customer_last_name, customer_address
  from customer_lu)"""
_SALES_TMP = """sales_tmp as (
  select s.id, s.store_id, st.store_key, s.product_id, p.product_key, s.customer_id, c.customer_key,
         s.transaction_time, s.quantity, s.amount, s.discount
  from sales_trxn s
  join store_t st on st.id = s.store_id
  join product_t p on p.id = s.product_id
  left join customer_t c on c.id = s.customer_id)"""
_SALES_T = """sales_t as (
  select row_number() over (order by id nulls first, store_id nulls first, store_key nulls first,
                                     product_id nulls first, product_key nulls first, customer_id nulls first,
                                     customer_key nulls first, transaction_time nulls first, quantity nulls first,
                                     amount nulls first, discount nulls first) as sales_key, *
  from sales_tmp)"""
_LOCATION_SRC = """location_src as (
  select row_number() over (order by s.id nulls first, s.store_id nulls first, st.region_id nulls first,
                                     r.country_id nulls first) as location_id,
         s.id as sales_id, s.store_id, st.region_id, r.country_id
  from sales_trxn s
  join store_lu st on st.id = s.store_id
  join region_lu r on r.id = st.region_id
  join country_lu c on c.id = r.country_id)"""


def _with(*ctes: str) -> str:
    return "with " + ",\n".join(ctes) + "\n"


def _audit(flag: bool) -> str:
    return f"{'true' if flag else 'false'} as active_flag, {T} as created_at, {T} as updated_at"


COUNTRY_TARGET_SQL = _with(_COUNTRY_T) + f"select *, {_audit(False)} from country_t"
REGION_TARGET_SQL = _with(_COUNTRY_T, _REGION_T) + f"select *, {_audit(False)} from region_t"
STORE_TARGET_SQL = _with(_COUNTRY_T, _REGION_T, _STORE_T) + f"select *, {_audit(False)} from store_t"
CATEGORY_TARGET_SQL = _with(_CATEGORY_T) + f"select *, {_audit(False)} from category_t"
SUBCATEGORY_TARGET_SQL = (
    _with(_CATEGORY_T, _SUBCATEGORY_T) + f"select *, {_audit(False)} from subcategory_t"
)
PRODUCT_TARGET_SQL = (
    _with(_CATEGORY_T, _SUBCATEGORY_T, _PRODUCT_T) + f"select *, {_audit(False)} from product_t"
)
CUSTOMER_TARGET_SQL = _with(_CUSTOMER_T) + f"select *, {_audit(True)} from customer_t"

_SALES_CHAIN = (_COUNTRY_T, _REGION_T, _STORE_T, _CATEGORY_T, _SUBCATEGORY_T, _PRODUCT_T,
                _CUSTOMER_T, _SALES_TMP, _SALES_T)
SALES_TARGET_SQL = _with(*_SALES_CHAIN) + f"select *, {_audit(False)} from sales_t"

LOCATION_HIERARCHY_SOURCE_SQL = _with(_LOCATION_SRC) + "select * from location_src"

LOCATION_HIERARCHY_TARGET_SQL = _with(*_SALES_CHAIN, _LOCATION_SRC) + f"""
select row_number() over (order by l.location_id nulls first, s.sales_key nulls first,
                                   st.store_key nulls first, r.region_key nulls first,
                                   c.country_key nulls first) as location_key,
       l.location_id as id, l.sales_id, s.sales_key, l.store_id, st.store_key,
       l.region_id, r.region_key, l.country_id, c.country_key, {_audit(True)}
from location_src l
left join sales_t s on s.id = l.sales_id
left join store_t st on st.id = l.store_id
left join region_t r on r.id = l.region_id
left join country_t c on c.id = l.country_id"""

MONTHLY_SALES_FACT_SQL = """
select cast(date_trunc('month', transaction_time) as date) as month,
       cast(sum(amount) as decimal(20,2)) as total_sales_amount
from sales_trxn group by 1"""

STORE_PRODUCT_MONTH_FACT_SQL = _with(*_SALES_CHAIN) + f"""
select store_key, product_key, strftime(transaction_time, '%Y-%m') as year_month,
       cast(sum(quantity) as bigint) as total_quantity,
       cast(sum(amount) as decimal(20,2)) as total_amount, {_audit(True)}
from sales_tmp group by 1, 2, 3"""


# --------------------------------------------------------------------------- staged files
# Column kinds of each staged entity, in file order, with text widths.
_STAGED_COLUMNS = {
    "country": [("id", "id"), ("country_desc", "text256")],
    "region": [("id", "id"), ("country_id", "int"), ("region_desc", "text256")],
    "store": [("id", "id"), ("region_id", "int"), ("store_desc", "text256")],
    "category": [("id", "id"), ("category_desc", "text1024")],
    "subcategory": [("id", "id"), ("category_id", "int"), ("subcategory_desc", "text256")],
    "product": [("id", "id"), ("subcategory_id", "int"), ("product_desc", "text256")],
    "customer": [("id", "id"), ("customer_first_name", "text256"), ("customer_middle_name", "text256"),
                 ("customer_last_name", "text256"), ("customer_address", "text256")],
    "sales": [("id", "id"), ("store_id", "required"), ("product_id", "required"), ("customer_id", "int"),
              ("transaction_time", "time"), ("quantity", "int"), ("amount", "money"), ("discount", "money")],
}

_TIME_RE = r"\s*([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?\s*"


def _norm_time(t: str) -> str:
    g = [f"regexp_extract({t}, '{_TIME_RE}', {i})" for i in range(1, 8)]
    frac = f"rpad(coalesce(nullif(substr({g[6]}, 2, 6), ''), '0'), 6, '0')"
    return (f"case when regexp_full_match({t}, '{_TIME_RE}') and cast({g[5]} as int) < 60 then "
            f"try_cast(lpad({g[0]}, 4, '0') || '-' || lpad({g[1]}, 2, '0') || '-' || lpad({g[2]}, 2, '0') || ' ' || "
            f"lpad({g[3]}, 2, '0') || ':' || lpad({g[4]}, 2, '0') || ':' || lpad({g[5]}, 2, '0') || '.' || {frac} "
            f"as timestamp) end")


def _is_int(t: str) -> str:
    return f"(regexp_full_match({t}, '-?[0-9]+') and try_cast({t} as bigint) is not null)"


def _field_error(t: str, kind: str) -> str:
    if kind == "id":
        return f"case when {t} is null then 'missing_id' when not {_is_int(t)} then 'bad_number' end"
    if kind == "required":
        return f"case when {t} is null then 'missing_required' when not {_is_int(t)} then 'bad_number' end"
    if kind == "int":
        return f"case when {t} is not null and not {_is_int(t)} then 'bad_number' end"
    if kind == "money":
        return (f"case when {t} is not null and not regexp_full_match({t}, '-?[0-9]{{1,18}}([.][0-9]{{1,2}})?') "
                f"then 'bad_number' end")
    if kind == "time":
        return f"case when {t} is not null and ({_norm_time(t)}) is null then 'bad_time' end"
    width = int(kind[4:])
    return f"case when length({t}) > {width} then 'too_long' end"


def _reason() -> str:
    whens = []
    for entity, cols in _STAGED_COLUMNS.items():
        errs = ", ".join(_field_error(f"fl[{i + 1}]", k) for i, (_, k) in enumerate(cols))
        whens.append(f"when entity = '{entity}' then case when len(fl) <> {len(cols)} then 'field_count' "
                     f"else coalesce({errs}) end")
    return "case " + " ".join(whens) + " else 'unknown_entity' end"


_CHECKED = f"""lines as (select distinct file_name, line_no, line, staged_at from staged_lines),
files as (select file_name, min(staged_at) as first_staged_at, count(distinct staged_at) as deliveries
          from lines group by file_name),
cur as (select l.*, f.first_staged_at, f.deliveries,
               regexp_extract(l.file_name, '^(.*)_data[.]csv/', 1) as entity
        from lines l join files f on f.file_name = l.file_name and l.staged_at = f.first_staged_at),
data as (select *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                    lambda x: case when x = '' then null
                              when length(x) >= 2 and starts_with(x, '"') and ends_with(x, '"')
                              then replace(x[2:length(x) - 1], '""', '"') else x end) as fl
         from cur where line_no > 1),
checked as (select *, {_reason()} as reason from data),
manifest as (
  select c.file_name, c.entity, cast(c.deliveries as bigint) as deliveries, c.first_staged_at,
         cast(count(d.line_no) as bigint) as data_lines, cast(count(d.reason) as bigint) as bad_lines,
         case when count(d.reason) > 0 then 'rejected' else 'accepted' end as status
  from (select distinct file_name, entity, deliveries, first_staged_at from cur) c
  left join checked d on d.file_name = c.file_name
  group by c.file_name, c.entity, c.deliveries, c.first_staged_at)"""

STAGED_FILE_MANIFEST_SQL = f"with {_CHECKED}\nselect * from manifest"
QUARANTINE_STAGED_LINES_SQL = (
    f"with {_CHECKED}\nselect file_name, line_no, line, reason from checked where reason is not null"
)


def _parsed(entity: str) -> str:
    cols = _STAGED_COLUMNS[entity]
    out = []
    for i, (name, kind) in enumerate(cols):
        t = f"fl[{i + 1}]"
        if kind in ("id", "int", "required"):
            out.append(f"cast({t} as bigint) as {name}")
        elif kind == "money":
            out.append(f"cast({t} as decimal(20,2)) as {name}")
        elif kind == "time":
            out.append(f"{_norm_time(t)} as {name}")
        else:
            out.append(f"{t} as {name}")
    return (f"parsed_{entity} as (select d.file_name, d.line_no, {', '.join(out)}, d.first_staged_at "
            f"from checked d join manifest m on m.file_name = d.file_name "
            f"where m.status = 'accepted' and d.entity = '{entity}')")


def _parse_sql(entity: str) -> str:
    names = ", ".join(n for n, _ in _STAGED_COLUMNS[entity])
    return f"with {_CHECKED},\n{_parsed(entity)}\nselect file_name, line_no, {names} from parsed_{entity}"


PARSED_STAGED_SALES_SQL = _parse_sql("sales")
PARSED_STAGED_CUSTOMERS_SQL = _parse_sql("customer")
PARSED_STAGED_PRODUCTS_SQL = _parse_sql("product")

LATE_SALES_SQL = f"""with {_CHECKED},
{_parsed('sales')}
select file_name, cast(date_trunc('month', transaction_time) as date) as month,
       cast(count(*) as bigint) as late_rows, cast(sum(amount) as decimal(20,2)) as late_amount
from parsed_sales
where transaction_time < cast(date_trunc('month', first_staged_at) as timestamp)
group by 1, 2"""


# --------------------------------------------------------------------------- reports
_TARGETS = _with(*_SALES_CHAIN)

SALES_STAR_VIEW_SQL = _TARGETS + """
select s.sales_key, s.id, s.transaction_time, s.quantity, s.amount, s.discount,
       st.store_desc, r.region_desc, c.country_desc, p.product_desc, sc.subcategory_desc,
       ca.category_desc, cu.customer_first_name, cu.customer_last_name
from sales_t s
left join store_t st on st.store_key = s.store_key
left join region_t r on r.region_key = st.region_key
left join country_t c on c.country_key = r.country_key
left join product_t p on p.product_key = s.product_key
left join subcategory_t sc on sc.subcategory_key = p.subcategory_key
left join category_t ca on ca.category_key = sc.category_key
left join customer_t cu on cu.customer_key = s.customer_key"""

MONTHLY_SALES_BY_COUNTRY_SQL = _TARGETS + """
select c.country_key, c.country_desc, cast(date_trunc('month', s.transaction_time) as date) as month,
       cast(count(*) as bigint) as sales_rows, cast(sum(s.quantity) as bigint) as total_quantity,
       cast(sum(s.amount) as decimal(20,2)) as total_amount
from sales_t s
join store_t st on st.store_key = s.store_key
join region_t r on r.region_key = st.region_key
join country_t c on c.country_key = r.country_key
group by 1, 2, 3"""

MONTHLY_SALES_BY_CATEGORY_SQL = _TARGETS + """
select ca.category_key, ca.category_desc, cast(date_trunc('month', s.transaction_time) as date) as month,
       cast(count(*) as bigint) as sales_rows, cast(sum(s.quantity) as bigint) as total_quantity,
       cast(sum(s.amount) as decimal(20,2)) as total_amount
from sales_t s
join product_t p on p.product_key = s.product_key
join subcategory_t sc on sc.subcategory_key = p.subcategory_key
join category_t ca on ca.category_key = sc.category_key
group by 1, 2, 3"""

FACT_RECONCILIATION_SQL = _TARGETS + """,
base as (select cast(date_trunc('month', transaction_time) as date) as month,
                cast(sum(amount) as decimal(20,2)) as base_total
         from sales_trxn where transaction_time is not null group by 1),
detail as (select cast(date_trunc('month', transaction_time) as date) as month,
                  cast(sum(amount) as decimal(20,2)) as detail_total
           from sales_tmp where transaction_time is not null group by 1)
select coalesce(b.month, d.month) as month, b.base_total, d.detail_total,
       cast(d.detail_total - b.base_total as decimal(20,2)) as difference
from base b full join detail d on d.month = b.month"""

ROWS_DROPPED_BY_LOOKUPS_SQL = """
with region_ok as (select id from region_lu where country_id in (select id from country_lu)),
store_ok as (select id from store_lu where region_id in (select id from region_ok)),
sub_ok as (select id from subcategory_lu where category_id in (select id from category_lu)),
chk as (
  select 'region' as entity, id, 'country_id' as parent_column, country_id as parent_value,
         country_id in (select id from country_lu) as in_src, country_id in (select id from country_lu) as in_ok
  from region_lu
  union all
  select 'store', id, 'region_id', region_id, region_id in (select id from region_lu),
         region_id in (select id from region_ok) from store_lu
  union all
  select 'subcategory', id, 'category_id', category_id, category_id in (select id from category_lu),
         category_id in (select id from category_lu) from subcategory_lu
  union all
  select 'product', id, 'subcategory_id', subcategory_id, subcategory_id in (select id from subcategory_lu),
         subcategory_id in (select id from sub_ok) from product_lu)
select entity, id, parent_column, parent_value,
       case when parent_value is null then 'null_reference'
            when not in_src then 'unknown_parent' else 'parent_dropped' end as cause
from chk where parent_value is null or not in_ok"""

_SOURCES = (("country", "country_lu"), ("region", "region_lu"), ("store", "store_lu"),
            ("category", "category_lu"), ("subcategory", "subcategory_lu"), ("product", "product_lu"),
            ("customer", "customer_lu"), ("sales", "sales_trxn"))

AUDIT_PRIMARY_KEYS_SQL = "\nunion all\n".join(
    f"select '{e}' as table_name, id as key_value, cast(count(*) as bigint) as row_count from {t} "
    f"group by id having id is null or count(*) > 1"
    for e, t in _SOURCES
)

_FKS = (("region", "region_lu", "country_id", "country_lu"), ("store", "store_lu", "region_id", "region_lu"),
        ("subcategory", "subcategory_lu", "category_id", "category_lu"),
        ("product", "product_lu", "subcategory_id", "subcategory_lu"),
        ("sales", "sales_trxn", "store_id", "store_lu"), ("sales", "sales_trxn", "product_id", "product_lu"),
        ("sales", "sales_trxn", "customer_id", "customer_lu"))

AUDIT_FOREIGN_KEYS_SQL = "\nunion all\n".join(
    f"select '{c}' as child_table, '{fk}' as fk_column, id as child_id, {fk} as missing_value from {ct} "
    f"where {fk} is not null and {fk} not in (select id from {pt} where id is not null)"
    for c, ct, fk, pt in _FKS
)

LOOKUP_SALES_KEYS_FULL_SQL = _with(*_SALES_CHAIN[:7]) + """
select s.id, s.store_id, st.store_key, s.product_id, p.product_key, s.customer_id, c.customer_key,
       s.transaction_time, s.quantity, s.amount, s.discount
from sales_trxn s
full join store_t st on st.id = s.store_id
full join product_t p on p.id = s.product_id
full join customer_t c on c.id = s.customer_id"""

ADD_MISSING_SALES_ROWS_SQL = f"""with {_CHECKED},
{_parsed('sales')}, {",".join(_SALES_CHAIN[:8])},
cand as (select d.id, d.store_id, st.store_key, d.product_id, p.product_key, d.customer_id, c.customer_key,
                d.transaction_time, d.quantity, d.amount, d.discount
         from parsed_sales d
         left join store_t st on st.id = d.store_id
         left join product_t p on p.id = d.product_id
         left join customer_t c on c.id = d.customer_id)
select * from sales_tmp
union all
select * from cand where id not in (select id from sales_tmp)"""

ADD_MISSING_CUSTOMER_ROWS_SQL = f"""with {_CHECKED},
{_parsed('customer')}
select * from customer_lu
union all
select id, customer_first_name, customer_middle_name, customer_last_name, customer_address
from parsed_customer where id not in (select id from customer_lu)"""


def _csv_time(t: str) -> str:
    return (f"strftime({t}, '%Y-%m-%d %H:%M:%S') || case when epoch_us({t}) % 1000000 <> 0 then "
            f"'.' || lpad(cast(epoch_us({t}) % 1000000 as varchar), 6, '0') else '' end")


def _csv_text(t: str) -> str:
    return (f"case when regexp_matches({t}, '[,\"\\r\\n]') then '\"' || replace({t}, '\"', '\"\"') || '\"' "
            f"else {t} end")


EXPORT_SALES_CSV_SQL = f"""
select 'ID,STORE_ID,PRODUCT_ID,CUSTOMER_ID,TRANSACTION_TIME,QUANTITY,AMOUNT,DISCOUNT' as line
union all
select concat_ws(',', coalesce(cast(id as varchar), ''), coalesce(cast(store_id as varchar), ''),
                 coalesce(cast(product_id as varchar), ''), coalesce(cast(customer_id as varchar), ''),
                 coalesce({_csv_time('transaction_time')}, ''), coalesce(cast(quantity as varchar), ''),
                 coalesce(cast(amount as varchar), ''), coalesce(cast(discount as varchar), ''))
from sales_trxn"""

EXPORT_PRODUCT_CSV_SQL = f"""
select 'ID,SUBCATEGORY_ID,PRODUCT_DESC' as line
union all
select concat_ws(',', coalesce(cast(id as varchar), ''), coalesce(cast(subcategory_id as varchar), ''),
                 coalesce({_csv_text('product_desc')}, ''))
from product_lu"""

_COUNTS = "\nunion all\n".join(
    f"select '{e}' as table_name, cast(count(*) as bigint) as row_count from {t}" for e, t in _SOURCES
)
CLONE_WAREHOUSE_SNAPSHOT_SQL = _COUNTS
SEED_SOURCE_DATABASE_SQL = _COUNTS
EXPORT_SOURCE_TABLES_SQL = "\nunion all\n".join(
    f"select '{e}' as table_name, '{e}_data.csv' as file_name, cast(count(*) as bigint) as row_count from {t}"
    for e, t in _SOURCES
)

# Empty text comes back NULL from a CSV round trip; every other row survives.
_TEXT_COLUMNS = {
    "country": ["country_desc"], "region": ["region_desc"], "store": ["store_desc"],
    "category": ["category_desc"], "subcategory": ["subcategory_desc"], "product": ["product_desc"],
    "customer": ["customer_first_name", "customer_middle_name", "customer_last_name", "customer_address"],
    "sales": [],
}
EXPORT_LOAD_ROUNDTRIP_SQL = "\nunion all\n".join(
    f"select '{e}' as table_name, cast(count(*) as bigint) as rows_out, cast(count(*) as bigint) as rows_in, "
    f"cast(count(*) filter (where {' or '.join(c + ' = ' + repr('') for c in _TEXT_COLUMNS[e]) or 'false'}) "
    f"as bigint) as changed_rows from {t}"
    for e, t in _SOURCES
)
