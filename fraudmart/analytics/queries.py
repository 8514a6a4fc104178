"""Named analytics queries over a directory of raw tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fraudmart.analytics import cards, clients, estimates, networks, report, terminals
from fraudmart.dataset import Dataset, get_latest_day, create_temp_warehouse
from fraudmart.operators import bloom
from fraudmart.rules import documents, flags, probing
from fraudmart.rules.cities import find_city_hops
from fraudmart.rules.report import build_fraud_report
from fraudmart.scratch import materialize
from fraudmart.session import run_in_parallel
from fraudmart.sources.feeds import Feed
from fraudmart.warehouse.terminals import deduplicate_terminals


def fraud_report_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count fraud report rows and distinct passports by day and rule, with subtotals."""
    return report.summary(build_fraud_report(Dataset(spark, sf_dir).rule_inputs()))


def fraud_repeat_offenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per passport flagged in the fraud report on multiple days."""
    return report.find_repeat_offenders(
        build_fraud_report(Dataset(spark, sf_dir).rule_inputs())
    )


def rule_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the investigators' verdicts."""
    data = Dataset(spark, sf_dir)
    master = data.master
    transactions, blocks, history = run_in_parallel(
        spark,
        lambda: data.stored_transactions(*probing.COLUMNS, "terminal"),
        lambda: materialize(data.card_blocks),
        lambda: materialize(data.terminal_history),
    )
    rules = {
        "fraud_bad_passport": lambda: flags.flag_blocked_cards(
            transactions, blocks, documents.PASSPORT_REASONS
        ),
        "fraud_bad_account": lambda: flags.flag_blocked_cards(
            transactions, blocks, documents.ACCOUNT_REASONS
        ),
        "fraud_amount_probing": lambda: flags.flag_amount_probing(
            transactions, master, probing.DAY_KEY
        ),
        "fraud_probing_per_card": lambda: flags.flag_amount_probing(
            transactions, master, probing.CARD_DAY_KEY
        ),
        "fraud_city_pairs": lambda: flags.flag_different_cities(
            transactions, master, history
        ),
    }
    flagged_by_rule = dict(zip(rules, run_in_parallel(spark, *rules.values())))
    return report.compute_rule_precision(flagged_by_rule, transactions, data.verdicts)


def blocked_spending_by_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each client's spending that was approved after a document became invalid."""
    data = Dataset(spark, sf_dir)
    return clients.summarize_blocked_spending(data.transactions, data.card_blocks)


def expiry_watchlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List passports and contracts that expire within 30 days of the latest batch."""
    data = Dataset(spark, sf_dir)
    as_of = get_latest_day(data.transaction_feed)
    recent_transactions = data.transactions_between(as_of - timedelta(6), as_of)
    return clients.find_expiring_documents(
        recent_transactions, data.master, as_of, recent_days=7
    )


def client_activity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per client: accounts, cards, activity, declines and most frequent city."""
    data = Dataset(spark, sf_dir)
    return clients.build_activity_profiles(
        data.transactions, data.master, data.terminal_history
    )


def card_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute card velocity per transaction over trailing 20-minute, 1-hour and 24-hour windows."""
    return cards.compute_velocity(
        Dataset(spark, sf_dir).stored_transactions(*cards.COLUMNS)
    )


def card_amount_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find successful transactions of at least ten times their card's prior 7-day median."""
    return cards.find_amount_spikes(
        Dataset(spark, sf_dir).stored_transactions(*cards.COLUMNS)
    )


def city_turnover_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up daily turnover and decline rate by point-in-time city and terminal type."""
    data = Dataset(spark, sf_dir)
    return terminals.build_turnover_rollup(data.transactions, data.terminal_history)


def city_hop_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize clients' city changes within an hour by route, with counts and median time gap."""
    return terminals.summarize_hop_routes(
        find_city_hops(Dataset(spark, sf_dir).sightings)
    )


def terminal_risk_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each city's top ten terminals by transactions flagged for invalid documents or probing."""
    data = Dataset(spark, sf_dir)
    transactions, blocks, latest_terminals = run_in_parallel(
        spark,
        lambda: data.stored_transactions(*probing.COLUMNS, "terminal"),
        lambda: materialize(data.card_blocks),
        lambda: deduplicate_terminals(Feed.of(data.terminal_snapshots).latest().rows),
    )
    blocked_flags = flags.flag_blocked_cards(
        transactions, blocks, documents.BLOCK_REASONS
    )
    probing_flags = flags.flag_amount_probing(
        transactions, data.master, probing.CARD_DAY_KEY
    )
    return terminals.rank_terminals_by_risk(
        transactions, blocked_flags.unionByName(probing_flags), latest_terminals
    )


def terminal_decline_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find consecutive declines at a terminal, which suggest an outage or stolen-card testing."""
    data = Dataset(spark, sf_dir)
    return terminals.find_decline_streaks(
        data.stored_transactions("terminal", "card_num", "oper_result")
    )


def common_point_of_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely skimming locations: terminals where cards were used shortly before a fraud."""
    data = Dataset(spark, sf_dir)
    return terminals.find_common_points_of_purchase(data.transactions, data.verdicts)


def identity_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clients linked directly or transitively by shared passports, phones or accounts."""
    data = Dataset(spark, sf_dir)
    return networks.find_client_rings(data.master, data.blacklist)


def blacklist_proximity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the shared-identifier hops from each client to the nearest blacklisted client."""
    data = Dataset(spark, sf_dir)
    return networks.compute_blacklist_distance(data.master, data.blacklist)


def terminal_risk_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate risk scores from defrauded cards across the card-terminal graph."""
    data = Dataset(spark, sf_dir)
    return networks.propagate_risk_scores(data.all_transactions, data.verdicts)


def approx_active_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct cards per city from stored daily sketches."""
    data = Dataset(spark, sf_dir)
    warehouse = create_temp_warehouse(spark)
    sketches = estimates.build_daily_card_sketches(
        data.transactions, data.terminal_history
    )
    warehouse.replace({estimates.CARD_SKETCHES: sketches})
    return estimates.estimate_active_cards(warehouse.read(estimates.CARD_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate amount quantiles per operation type and result, as a basis for setting limits."""
    return estimates.estimate_amount_quantiles(Dataset(spark, sf_dir).all_transactions)


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which terminals and cards account for at least 1% of a batch's rows."""
    return estimates.find_heavy_hitters(Dataset(spark, sf_dir).transaction_feed)


def blacklist_prescreen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every client's passport against a stored Bloom filter of the blacklist."""
    data = Dataset(spark, sf_dir)
    warehouse = create_temp_warehouse(spark)
    bloom_filter = bloom.build_filter(
        data.blacklist.select("passport_num"), "passport_num"
    )
    warehouse.replace({estimates.BLACKLIST_SCREEN: bloom_filter})
    passports = data.master.clients.select("passport_num").dropna().distinct()
    stored_filter = warehouse.read(estimates.BLACKLIST_SCREEN)
    return bloom.might_contain(stored_filter, passports, "passport_num", "maybe_listed")
