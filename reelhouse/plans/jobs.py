"""Runnable jobs: one function of ``(spark, root)`` per report or table, where ``root`` is the
folder holding the landed source tables.

Each job reads the source model (redeliveries removed) and, where it reports on the star, the star
built from it. Routines with a selective filter (a month, a cut-off moment, open rentals) are
given the landed table instead and remove repeats after filtering, so the filter reaches the
Parquet scan. Within one session the source and the star are built once and shared (see
:func:`reelhouse.plans.star.star_for`). Parameters of the routines have defaults so that the jobs
can run unattended; the underlying operators take them explicitly.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as Ac
from ..operators import analytics as An
from ..operators import changes as Ch
from ..operators import graph as G
from ..operators import integrity as I
from ..operators import keys as K
from ..operators import models as M
from ..operators import patrons as P
from ..operators import quality as Q
from ..operators import reports as Rp
from ..operators import routines as Rt
from ..operators import sales as Sa
from ..operators import source_views as SV
from ..operators import usage as U
from ..session import scratch_path, stored
from ..sources import ingest as Ing
from ..sources.landing import read_source
from ..streaming import feeds as St
from . import audit as Au
from . import tables as T
from . import versions as V
from . import warehouse as W
from .star import read_star, source_for, star_for


# ---- star tables ---------------------------------------------------------------------------

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar from the first rental day to the last return day."""
    return star_for(spark, root).dim_date


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """One row per patron with its address flattened in and a text status."""
    return star_for(spark, root).dim_customer


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """One row per category id with its name."""
    return star_for(spark, root).dim_category


def dim_film(spark: SparkSession, root: str) -> DataFrame:
    """One row per film with its attributes and its joined category label."""
    return star_for(spark, root).dim_film


def dim_actor(spark: SparkSession, root: str) -> DataFrame:
    """One row per actor, names as given."""
    return star_for(spark, root).dim_actor


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """One row per store with address, city, country and manager name."""
    return star_for(spark, root).dim_store


def fact_rental(spark: SparkSession, root: str) -> DataFrame:
    """One row per rental whose copy, film, customer and store are known."""
    return star_for(spark, root).fact_rental


def fact_payment(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment by a known customer, linked to its rental fact if any."""
    return star_for(spark, root).fact_payment


def fact_film_actor(spark: SparkSession, root: str) -> DataFrame:
    """Distinct film and actor key pairs of the cast links."""
    return star_for(spark, root).fact_film_actor


def agg_rental_by_film_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rentals, revenue and mean days per film and store."""
    return star_for(spark, root).agg_rental_by_film_store_month


def agg_payment_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payments, total and mean amount per customer."""
    return star_for(spark, root).agg_payment_by_customer_month


# ---- star reports --------------------------------------------------------------------------

def rental_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readable rental listing on calendar days; city and country of the store."""
    s = star_for(spark, root)
    return Rp.rental_summary(s.fact_rental, s.dim_customer, s.dim_film, s.dim_store, s.dim_date)


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readable payment listing on calendar days; city and country of the patron."""
    s = star_for(spark, root)
    return Rp.payment_summary(s.fact_payment, s.dim_customer, s.dim_date)


def film_performance(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, revenue and payment-weighted means per film and store."""
    s = star_for(spark, root)
    return Rp.film_performance(s.dim_film, s.fact_rental, s.fact_payment, s.dim_store)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer value inflated by rental count, as the row-level join gives."""
    s = star_for(spark, root)
    return Rp.customer_lifetime_value(s.dim_customer, s.fact_rental, s.fact_payment, s.dim_date)


def customer_lifetime_value_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Per customer value as the plain sum of payments."""
    s = star_for(spark, root)
    return Rp.customer_lifetime_value(s.dim_customer, s.fact_rental, s.fact_payment, s.dim_date,
                                      corrected=True)


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, revenue, distinct customers and mean payment per store."""
    s = star_for(spark, root)
    return Rp.store_performance(s.dim_store, s.fact_rental, s.fact_payment)


def top_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k customers with the highest (inflated) lifetime value."""
    s = star_for(spark, root)
    clv = Rp.customer_lifetime_value_by_id(s.dim_customer, s.fact_rental, s.fact_payment,
                                           s.dim_date)
    return Rp.top_customers(clv, k)


def top_films(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k film-and-store rows with the highest revenue."""
    s = star_for(spark, root)
    perf = Rp.film_performance_by_id(s.dim_film, s.fact_rental, s.fact_payment, s.dim_store)
    return Rp.top_films(perf, k)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the eleven star tables under their labels."""
    return Rp.table_row_counts(star_for(spark, root).tables())


# ---- listings over the source model --------------------------------------------------------

def customer_list(spark: SparkSession, root: str) -> DataFrame:
    """Patron listing with address, phone, city, country and an active note."""
    s = source_for(spark, root)
    return SV.customer_list(s.patron, s.address)


def staff_list(spark: SparkSession, root: str) -> DataFrame:
    """Staff listing with address, phone, city, country and store."""
    s = source_for(spark, root)
    return SV.staff_list(s.staff, s.address)


def film_list(spark: SparkSession, root: str) -> DataFrame:
    """Film listing per category name with the cast joined into one text."""
    s = source_for(spark, root)
    return SV.film_list(s.film, s.film_category, s.film_actor, s.actor)


def film_list_proper_case(spark: SparkSession, root: str) -> DataFrame:
    """The film listing with cast names as one capital then lower case."""
    s = source_for(spark, root)
    return SV.film_list(s.film, s.film_category, s.film_actor, s.actor, proper_case=True)


def sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Payments for rentals per store, labelled by city, country and manager."""
    s = source_for(spark, root)
    return SV.sales_by_store(s.payment, s.rental, s.inventory, s.store, s.address, s.staff)


def sales_by_film_category(spark: SparkSession, root: str) -> DataFrame:
    """Payments for rentals per category name, highest first."""
    s = source_for(spark, root)
    return SV.sales_by_film_category(s.payment, s.rental, s.inventory, s.film, s.film_category)


def actor_info(spark: SparkSession, root: str) -> DataFrame:
    """Per actor, titles grouped by category as one text."""
    s = source_for(spark, root)
    return SV.actor_info(s.actor, s.film_actor, s.film_category, s.film)


# ---- routines ------------------------------------------------------------------------------

# Default parameters for unattended runs of the parameterised routines.
REWARDS_MIN_PURCHASES = 2
REWARDS_MIN_AMOUNT = Decimal("10.00")
REWARDS_TODAY = dt.date(2024, 12, 15)
BALANCE_AS_OF = dt.datetime(2024, 6, 30)
OVERDUE_AS_OF = dt.datetime(2024, 12, 31)
SEARCH_TERMS = ("ka", "lomi", "dar")


def rewards_report(spark: SparkSession, root: str, min_purchases: int = REWARDS_MIN_PURCHASES,
                   min_amount: Decimal = REWARDS_MIN_AMOUNT,
                   today: dt.date = REWARDS_TODAY) -> DataFrame:
    """Patron rows of customers whose last-month payments beat both thresholds."""
    s = source_for(spark, root)
    return Rt.rewards_report(s.raw["payment"], s.patron, min_purchases, min_amount, today)


def rewards_count(spark: SparkSession, root: str, min_purchases: int = REWARDS_MIN_PURCHASES,
                  min_amount: Decimal = REWARDS_MIN_AMOUNT,
                  today: dt.date = REWARDS_TODAY) -> DataFrame:
    """How many customers the rewards report lists."""
    s = source_for(spark, root)
    return Rt.rewards_count(s.raw["payment"], s.patron, min_purchases, min_amount, today)


def rewards_every_month(spark: SparkSession, root: str,
                        min_purchases: int = REWARDS_MIN_PURCHASES,
                        min_amount: Decimal = REWARDS_MIN_AMOUNT) -> DataFrame:
    """The rewards rule applied to every calendar month at once."""
    return Rt.rewards_every_month(source_for(spark, root).payment, min_purchases, min_amount)


def customer_balance(spark: SparkSession, root: str,
                     as_of: dt.datetime = BALANCE_AS_OF) -> DataFrame:
    """Each patron's balance at ``as_of``: fees plus late days minus payments."""
    s = source_for(spark, root)
    return Rt.customer_balance(s.patron, s.raw["rental"], s.inventory, s.film, s.raw["payment"],
                               as_of)


def inventory_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """For every copy, whether it is on the shelf."""
    s = source_for(spark, root)
    return Rt.inventory_in_stock(s.inventory, s.raw["rental"])


def inventory_held_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """For every copy, its open-rental count and its single holder."""
    s = source_for(spark, root)
    return Rt.inventory_held_by_customer(s.inventory, s.raw["rental"])


def film_in_stock(spark: SparkSession, root: str, film_id: int | None = None,
                  store_id: int | None = None) -> DataFrame:
    """Copies (of one film at one store, or all) on the shelf."""
    s = source_for(spark, root)
    return Rt.film_in_stock(s.inventory, s.raw["rental"], film_id, store_id)


def film_not_in_stock(spark: SparkSession, root: str, film_id: int | None = None,
                      store_id: int | None = None) -> DataFrame:
    """Copies (of one film at one store, or all) rented out."""
    s = source_for(spark, root)
    return Rt.film_not_in_stock(s.inventory, s.raw["rental"], film_id, store_id)


def stock_by_film_store(spark: SparkSession, root: str) -> DataFrame:
    """Copies, copies on the shelf and copies out per film and store."""
    s = source_for(spark, root)
    return Rt.stock_by_film_store(s.inventory, s.raw["rental"])


def overdue_open_rentals(spark: SparkSession, root: str,
                         as_of: dt.datetime = OVERDUE_AS_OF) -> DataFrame:
    """Open rentals kept past the film's rental duration at ``as_of``."""
    s = source_for(spark, root)
    return Rt.overdue_open_rentals(s.raw["rental"], s.inventory, s.film, as_of)


STATEMENT_AS_OF = dt.datetime(2024, 12, 31)
LAST_STOCK_DAY = dt.date(2024, 12, 31)


def customer_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every charge and payment of each patron with the balance after it."""
    s = source_for(spark, root)
    return Ac.customer_statement(Ac.account_entries(s.patron, s.rental, s.inventory, s.film,
                                                    s.payment))


def receivables_ageing(spark: SparkSession, root: str,
                       as_of: dt.datetime = STATEMENT_AS_OF) -> DataFrame:
    """What each patron owes at ``as_of``, by the age of the unpaid charges."""
    s = source_for(spark, root)
    entries = Ac.account_entries(s.patron, s.rental, s.inventory, s.film, s.payment)
    return Ac.receivables_ageing(s.patron, entries, as_of)


def stock_utilisation_by_month(spark: SparkSession, root: str,
                               last_day: dt.date = LAST_STOCK_DAY) -> DataFrame:
    """Share of each store's stock that was out on loan, per month."""
    s = source_for(spark, root)
    return U.stock_utilisation_by_month(s.inventory, s.raw["rental"], last_day)


def peak_copies_out(spark: SparkSession, root: str) -> DataFrame:
    """Most copies of each film and store ever out at the same moment."""
    s = source_for(spark, root)
    return U.peak_copies_out(s.inventory, s.raw["rental"])


def film_payback(spark: SparkSession, root: str) -> DataFrame:
    """Cost and revenue of each film's copies, and the day they had paid for themselves."""
    s = source_for(spark, root)
    return U.film_payback(s.film, s.inventory, s.rental, s.payment)


def delete_impact(spark: SparkSession, root: str, table: str = "staff", key: int = 1) -> DataFrame:
    """Rows of every table that deleting one record would take along or clear."""
    tables = dict(source_for(spark, root).tables)
    tables.pop("film_change")
    return I.delete_impact(tables, table, key)


# ---- revenue -------------------------------------------------------------------------------

def monthly_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, payments and rentals paid per payment month and store."""
    s = source_for(spark, root)
    return Sa.monthly_store_revenue(s.payment, s.rental, s.inventory)


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and payments per payment month and category name."""
    s = source_for(spark, root)
    return Sa.monthly_category_revenue(s.payment, s.rental, s.inventory, s.film, s.film_category)


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by payment year, store country and film category with all subtotals."""
    s = star_for(spark, root)
    return Rp.revenue_cube(s.fact_payment, s.fact_rental, s.dim_store, s.dim_film)


def actor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Films, rentals and revenue per actor through the cast links."""
    s = source_for(spark, root)
    return Sa.actor_revenue(s.actor, s.film_actor, s.film, s.inventory, s.rental, s.payment)


# ---- data quality and reconciliation -------------------------------------------------------

def films_never_rented(spark: SparkSession, root: str) -> DataFrame:
    """Films with no rental of any copy, with their copy counts."""
    s = source_for(spark, root)
    return Q.films_never_rented(s.film, s.inventory, s.rental)


def copies_never_rented(spark: SparkSession, root: str) -> DataFrame:
    """Copies that appear in no rental."""
    s = source_for(spark, root)
    return Q.copies_never_rented(s.inventory, s.rental)


def customers_without_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Patrons who never rented, with status and payment count."""
    s = source_for(spark, root)
    return Q.customers_without_rentals(s.patron, s.rental, s.payment)


def copies_with_several_open_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Copies claimed by two or more open rentals."""
    return Q.copies_with_several_open_rentals(source_for(spark, root).raw["rental"])


def late_arriving_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals that reached the extract more than two days late."""
    return Q.late_arriving_rentals(source_for(spark, root).rental)


def off_calendar_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose day key has no calendar row."""
    s = star_for(spark, root)
    return Q.off_calendar_facts(s.fact_rental, s.fact_payment, s.dim_date)


def reconcile_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Star revenue against source sales per store."""
    s = star_for(spark, root)
    perf = Rp.store_performance(s.dim_store, s.fact_rental, s.fact_payment)
    src = source_for(spark, root)
    sales = SV.sales_by_store_id(src.payment, src.rental, src.inventory, src.store, src.address,
                                 src.staff)
    return Q.reconcile_store_revenue(perf, sales)


def reconcile_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Payment amounts traced from source to star to rollup."""
    s = star_for(spark, root)
    return Q.reconcile_payment_rollup(source_for(spark, root).payment, s.fact_payment,
                                      s.agg_payment_by_customer_month, s.dim_date)


# ---- audits --------------------------------------------------------------------------------

def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated declared keys in the tables as stored."""
    raw = read_source(spark, root, dedupe=False)
    return I.check_unique(raw.tables)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and values for every declared reference."""
    return I.check_references(source_for(spark, root).raw)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every declared value rule."""
    return I.check_domains(source_for(spark, root).raw)


# ---- film search copy ----------------------------------------------------------------------

def film_text_insert(spark: SparkSession, root: str) -> DataFrame:
    """The film search copy after the insert events."""
    s = source_for(spark, root)
    return Ch.film_text_insert(Ch.film_text_from_film(s.film), s.film_change)


def film_text_update(spark: SparkSession, root: str) -> DataFrame:
    """The film search copy after the real update events, in order."""
    s = source_for(spark, root)
    return Ch.film_text_update(Ch.film_text_from_film(s.film), s.film_change)


def film_text_delete(spark: SparkSession, root: str) -> DataFrame:
    """The film search copy after the delete events."""
    s = source_for(spark, root)
    return Ch.film_text_delete(Ch.film_text_from_film(s.film), s.film_change)


def film_text_search(spark: SparkSession, root: str,
                     terms: tuple[str, ...] = SEARCH_TERMS) -> DataFrame:
    """Films whose title or description holds any of the terms."""
    s = source_for(spark, root)
    return Ch.film_text_search(Ch.film_text_from_film(s.film), list(terms))


def film_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each film's title and description with its period."""
    s = source_for(spark, root)
    return Ch.film_history(s.film, s.film_change)


def rental_titles_when_rented(spark: SparkSession, root: str) -> DataFrame:
    """Every rental with the title its film had at that time."""
    s = source_for(spark, root)
    return Ch.rental_titles_when_rented(s.rental, s.inventory,
                                        Ch.film_history(s.film, s.film_change))


# ---- co-star graph -------------------------------------------------------------------------

def actor_costar_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of actors who share films."""
    s = source_for(spark, root)
    return G.costar_components(s.actor, s.film_actor)


def actor_costar_distance(spark: SparkSession, root: str) -> DataFrame:
    """Links from the most prolific actor through shared films."""
    s = source_for(spark, root)
    return G.costar_distance(s.actor, s.film_actor)


# ---- approximate dashboards, sampling, behaviour ------------------------------------------

def approx_distinct_customers_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct renting customers per store and month."""
    s = source_for(spark, root)
    return An.approx_distinct_customers_by_store_month(s.rental, s.inventory)


def approx_rental_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of rental hours per store."""
    s = source_for(spark, root)
    return An.approx_rental_hours_quantiles(s.rental, s.inventory)


def approx_frequent_films(spark: SparkSession, root: str) -> DataFrame:
    """Films with at least one percent of all rentals."""
    s = source_for(spark, root)
    return An.frequent_films(s.rental, s.inventory)


def sample_rentals_by_store(spark: SparkSession, root: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A repeatable sample of about ``fraction`` of each store's rentals."""
    s = source_for(spark, root)
    return An.sample_rentals_by_store(s.rental, s.inventory, fraction, seed)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Per patron first and last rental, counts, spend and last payment."""
    s = source_for(spark, root)
    return An.customer_rfm(s.patron, s.rental, s.payment)


# ---- models ------------------------------------------------------------------------------

def patron_churn_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the churn model on patrons outside the held-out fifth, save it and the scores of every
    patron under ``out`` (a fresh folder under the checkpoint folder by default)."""
    s = source_for(spark, root)
    features = M.patron_features(s.patron, s.rental, s.payment)
    model = M.fit_churn_model(features, F.col("customer_id") % 5 != 0)
    target = out or scratch_path(spark, "patron-churn")
    model.write().save(f"{target}/model")
    M.score_churn(model, features).write.parquet(f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


def patron_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Behaviour segments of patrons (k-means on recency, frequency, spend)."""
    s = source_for(spark, root)
    return M.patron_segments(M.patron_features(s.patron, s.rental, s.payment), k)


def film_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` unrented films per patron from implicit ALS."""
    s = source_for(spark, root)
    return M.film_recommendations(s.patron, s.film, s.rental, s.inventory, n)


def monthly_rental_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Rentals per store for the next ``horizon`` months."""
    s = source_for(spark, root)
    return M.monthly_rental_forecast(s.rental, s.inventory, horizon)


# ---- storage-facing jobs -------------------------------------------------------------------
# Each writes under ``out`` (a fresh folder under the checkpoint folder by default) and returns
# its report read back from what was written.

def build_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild, write and publish the eleven star tables; returns row counts."""
    return W.build_warehouse(spark, root, out or scratch_path(spark, "warehouse"))


def incremental_warehouse_load(spark: SparkSession, root: str, star: str) -> DataFrame:
    """Bring the star published under ``star`` up to date; returns the changes per fact and month."""
    return V.update_warehouse(spark, root, star)


def compare_warehouse_versions(spark: SparkSession, star: str, old: str, new: str,
                               out: str | None = None) -> DataFrame:
    """Rows that differ between two published versions of a star, per table and month."""
    return V.compare_versions(read_star(spark, star, old), read_star(spark, star, new),
                              out or scratch_path(spark, "star-differences"))


def refresh_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the seven star reports from the star published under ``root``; returns row counts."""
    return W.refresh_reports(spark, root, out or scratch_path(spark, "reports"))


def export_facts_by_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the facts as month folders and report each partition."""
    s = star_for(spark, root)
    return W.export_facts_by_month(spark, s.fact_rental, s.fact_payment,
                                   out or scratch_path(spark, "facts-by-month"))


def ingest_source_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the extracts as typed tables, quarantining rule breakers."""
    return Ing.ingest_source_tables(spark, root, out or scratch_path(spark, "landed"))


def deduplicate_landed_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feeds without redeliveries and list the repeated keys."""
    return Ing.deduplicate_landed_rows(spark, root, out or scratch_path(spark, "deduplicated"))


def merge_duplicate_patrons(patron: DataFrame, rental: DataFrame, payment: DataFrame,
                            out: str) -> DataFrame:
    """Merge patrons registered more than once, and write patron, rental and payment with the ids
    that stay under ``out``; returns who was merged and what moved."""
    merged = stored(P.duplicate_patrons(patron), "merged-patrons")
    moves = merged.select(F.col("customer_id").alias("old_id"), F.col("kept_id").alias("new_id"))
    moved = I.cascade_over_references({"rental": rental, "payment": payment}, "patron", moves,
                                      (("rental", "customer_id", "patron", "customer_id"),
                                       ("payment", "customer_id", "patron", "customer_id")))
    version = T.new_version()
    moved["patron"] = patron.join(merged, "customer_id", "left_anti").select(*patron.columns)
    for name, df in moved.items():
        df.write.mode("errorifexists").parquet(f"{out}/{version}/{name}")
    T.mark_published(patron.sparkSession, out, version)
    return P.merge_report(merged, rental, payment)


def load_film_batch(batch: DataFrame, out: str, now: dt.datetime) -> DataFrame:
    """Load films that arrive as text into an empty film table; returns the accepted rows."""
    return Ing.load_text_batch(batch, "film", out, now)


def audit_source_integrity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the key, reference and value-rule audits and summarise them."""
    return Au.audit_source_integrity(spark, root, out or scratch_path(spark, "audit"))


def register_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Expose tables, reports and routines to SQL in this session."""
    return W.register_views(spark, source_for(spark, root), star_for(spark, root))


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys for patrons, stable however the data is partitioned."""
    patron = source_for(spark, root).patron.select("customer_id")
    return K.assign_surrogate_keys(patron, "customer_id", "customer_key")


# ---- streaming ---------------------------------------------------------------------------
# Each reads the landed table as a file stream to the end of what is available, then returns
# the table the stream maintains.

def stream_store_daily_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Payments streamed into daily revenue per store."""
    run = St.StreamRun(out or scratch_path(spark, "stream-store-daily-revenue"))
    return St.store_daily_revenue(spark, root, root, run)


def stream_open_rentals_by_store(spark: SparkSession, root: str,
                                 out: str | None = None) -> DataFrame:
    """Rentals streamed into rental, open and customer counts per store."""
    run = St.StreamRun(out or scratch_path(spark, "stream-open-rentals"))
    return St.open_rentals_by_store(spark, root, root, run)


def stream_rental_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rentals streamed into a clean table holding each rental once."""
    run = St.StreamRun(out or scratch_path(spark, "stream-rental-dedup"))
    return St.rental_dedup(spark, root, run)


def stream_payment_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Payments streamed into monthly totals per customer."""
    run = St.StreamRun(out or scratch_path(spark, "stream-payment-rollup"))
    return St.payment_rollup(spark, root, run)


def sync_film_text_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The change feed streamed into the film search copy."""
    run = St.StreamRun(out or scratch_path(spark, "stream-film-text"))
    return St.sync_film_text(spark, root, root, run)


def store_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rentals started, returns and payments per store and day."""
    s = source_for(spark, root)
    return Sa.store_daily_activity(s.rental, s.inventory, s.payment)


def film_category_mix_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and their share per store and category name."""
    s = source_for(spark, root)
    return Sa.film_category_mix_by_store(s.rental, s.inventory, s.film, s.film_category)


def staff_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, payments, amount and customers per staff member."""
    s = source_for(spark, root)
    return Sa.staff_activity(s.staff, s.rental, s.payment)


def patron_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sign-up cohort renting in each later month."""
    s = source_for(spark, root)
    return Sa.patron_cohort_retention(s.patron, s.raw["rental"])
