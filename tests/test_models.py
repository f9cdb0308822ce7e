"""Tests for the ML queries, evaluated on held-out data."""

import json
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, time, timedelta
from math import isfinite
from statistics import mean, median

import pytest

from tests.support.tables import (
    PROFILE,
    assert_same_rows,
    time_at,
    make_card,
    make_document,
    frame,
    make_page,
    read_rows,
    collect_rows,
)
from vacansift.analytics.logs import parse_log
from vacansift.layouts import Layout
from vacansift.models import (
    forecast,
    log_templates,
    occupations,
    pairs,
    pay,
    selectors,
    title_families,
)
from vacansift.models.training import load_model
from vacansift.operators.cards import accepted_cards, validate_cards, validate_pages
from vacansift.operators.relational import with_columns
from vacansift.operators.site_layouts import SELECTOR_COLUMNS, extract_site_cards
from vacansift.plans import learning
from vacansift.plans.inputs import documents
from vacansift.sources.tables import load


class TestOccupations:
    def test_held_out_accuracy_and_saved_model_predictions(
        self, spark, sample_dir, tmp_path
    ):
        labels = load(spark, sample_dir, "occupation_labels")
        result = occupations.classify_occupations(
            documents(spark, sample_dir), labels, str(tmp_path)
        )

        predicted = {row.doc_id: row.occupation for row in result.predictions.collect()}
        accuracy = mean(
            predicted[row["doc_id"]] == row["occupation"]
            for row in collect_rows(labels)
            if row["held_out"]
        )
        assert accuracy >= 0.9
        assert json.loads((tmp_path / "metrics.json").read_text())[
            "accuracy"
        ] == pytest.approx(accuracy)

        variants = [
            make_document(1, title="line cook", business=None),
            make_document(2, title=" LINE\n cook", business=""),
        ]
        model = load_model(str(tmp_path))
        first, second = occupations.predict(
            model, frame(spark, "stored_postings", variants)
        ).collect()
        assert first[1:] == second[1:] == ("food", pytest.approx(1, abs=0.2))

    def test_beats_majority_class_baseline_with_few_labels(self, spark, small_dir):
        labels = read_rows(small_dir, "occupation_labels")
        ((majority_class, _),) = Counter(
            row["occupation"] for row in labels if not row["held_out"]
        ).most_common(1)
        predicted = {
            row.doc_id: row.occupation
            for row in learning.classify_occupations(spark, small_dir).collect()
        }
        held_out = [row for row in labels if row["held_out"]]
        num_correct = sum(
            predicted[row["doc_id"]] == row["occupation"] for row in held_out
        )
        assert num_correct > 2 * sum(
            row["occupation"] == majority_class for row in held_out
        )

    @pytest.mark.parametrize(
        ("held_out", "expected"), [(True, (None, None)), (False, ("food", 1.0))]
    )
    def test_training_excludes_held_out_labels(
        self, spark, tmp_path, held_out, expected
    ):
        labels = [
            {"doc_id": 1, "occupation": "food", "held_out": held_out},
            {"doc_id": 2, "occupation": "secret", "held_out": True},
            {"doc_id": 9, "occupation": "no document", "held_out": False},
        ]
        postings = frame(
            spark,
            "stored_postings",
            [make_document(1), make_document(2, title=None, business=None)],
        )
        result = occupations.classify_occupations(
            postings, frame(spark, "occupation_labels", labels), str(tmp_path)
        )
        assert [row[1:] for row in result.predictions.collect()] == [expected] * 2


class TestPay:
    @pytest.mark.parametrize(
        ("folder", "limit"), [("small_dir", 0.15), ("sample_dir", 0.08)]
    )
    def test_held_out_error_is_below_limit_and_median_baseline(
        self, spark, request, folder, limit
    ):
        rows = learning.estimate_pay(spark, request.getfixturevalue(folder)).collect()
        baseline = median(row.stated for row in rows if row.role == "train")
        test_rows = [row for row in rows if row.role == "test"]

        error = median(abs(row.estimate - row.stated) / row.stated for row in test_rows)

        assert error < min(
            limit, median(abs(baseline - row.stated) / row.stated for row in test_rows)
        )

    @pytest.mark.parametrize(
        ("salary", "estimate"),
        [("$0 hourly", None), ("$10 hourly", pytest.approx(20_800))],
    )
    def test_trains_only_on_postings_with_pay_before_cutoff(
        self, spark, tmp_path, salary, estimate
    ):
        postings = [
            make_document(1, salary=salary, date=date(2024, 1, 1)),
            make_document(
                2,
                salary="$99 hourly",
                date=None,
                title=None,
                business=None,
                location=None,
            ),
        ]
        result = pay.estimate_pay(
            frame(spark, "stored_postings", postings), date(2024, 2, 1), str(tmp_path)
        )
        assert [row.estimate for row in result.predictions.collect()] == [estimate] * 2

    def test_fits_high_paying_and_rare_titles_and_ignores_outliers(
        self, spark, sample_dir, tmp_path
    ):
        title_salaries = (
            [("neurosurgeon", 400_000)] * 60
            + [("harpist", 150_000)] * 4
            + [("harpist", 150_000 * 2080)]
        )
        extra_rows = [
            make_document(
                -n,
                title=title,
                salary=f"${amount} annually",
                date=date(2024, 3, 1),
                business=f"F{n}",
            )
            for n, (title, amount) in enumerate(title_salaries, start=1)
        ]
        # Replicate the sample six times so that the rare title appears in fewer than 1 in 2,000 training postings.
        copies = with_columns(
            documents(spark, sample_dir), copy="explode(sequence(1, 6))"
        )
        postings = (
            with_columns(copies, job_link="job_link || copy")
            .drop("copy")
            .union(frame(spark, "stored_postings", extra_rows))
        )

        result = pay.estimate_pay(postings, learning.PAY_TEST_FROM, str(tmp_path))

        new_rows = [
            make_document(1, title="Neurosurgeon"),
            make_document(2, title="harpist"),
        ]
        estimates = pay.predict(
            load_model(str(tmp_path)), frame(spark, "stored_postings", new_rows)
        ).orderBy("doc_id")
        assert result.predictions.filter("role = 'train'").count() > 5 * 2000
        assert [row.estimate for row in estimates.collect()] == pytest.approx(
            [400_000, 150_000], rel=0.15
        )


class TestPairs:
    def test_predictions_are_accurate_and_invariant_to_ids_pair_order_and_held_out_labels(
        self, spark, sample_dir, tmp_path
    ):
        postings = documents(spark, sample_dir)
        labels = load(spark, sample_dir, "pair_labels")
        swapped = with_columns(
            labels,
            pair_id="-pair_id",
            left_doc_id="right_doc_id",
            right_doc_id="left_doc_id",
        )
        flipped_labels = with_columns(
            swapped, same_vacancy="IF(held_out, NOT same_vacancy, same_vacancy)"
        )

        result = pairs.match_posting_pairs(postings, labels, f"{tmp_path}/plain")
        perturbed_result = pairs.match_posting_pairs(
            postings, flipped_labels, f"{tmp_path}/altered"
        )

        predicted = {row.pair_id: row.predicted for row in result.predictions.collect()}
        assert (
            mean(
                predicted[row.pair_id] == row.same_vacancy
                for row in labels.filter("held_out").collect()
            )
            >= 0.88
        )
        assert min(result.metrics["precision"], result.metrics["recall"]) >= 0.85
        assert_same_rows(
            with_columns(perturbed_result.predictions, pair_id="-pair_id"),
            result.predictions,
        )

    @pytest.mark.parametrize(
        ("held_out", "same", "score"),
        [(True, False, 1), (False, False, 0), (False, True, 1)],
    )
    def test_scores_with_zero_or_one_training_pair(
        self, spark, tmp_path, held_out, same, score
    ):
        labels = [
            {
                "pair_id": 1,
                "left_doc_id": 1,
                "right_doc_id": 2,
                "same_vacancy": same,
                "held_out": held_out,
            }
        ]
        postings = frame(spark, "stored_postings", [make_document(1), make_document(2)])
        result = pairs.match_posting_pairs(
            postings, frame(spark, "pair_labels", labels), str(tmp_path)
        )
        assert result.predictions.collect() == [(1, held_out, score, score == 1)]


class TestForecast:
    def test_beats_mean_baseline_without_data_leakage(
        self, spark, sample_dir, tmp_path
    ):
        postings = documents(spark, sample_dir)
        start = learning.FORECAST_FROM
        result = forecast.forecast_daily_postings(postings, start, f"{tmp_path}/all")
        masked_postings = with_columns(
            postings, date=f"IF(date < DATE '{start}', date, NULL)"
        )

        assert result.metrics["error"] < 0.8 * result.metrics["baseline_error"]
        assert_same_rows(
            forecast.forecast_daily_postings(
                masked_postings, start, f"{tmp_path}/blind"
            ).predictions.drop("actual"),
            result.predictions.drop("actual"),
        )

    def test_old_postings_affect_forecast(self, spark, tmp_path):
        start = date(2024, 5, 20)
        old_rows = [
            make_document(n, source="paused", date=start - timedelta(60 + n % 70))
            for n in range(700)
        ]
        recent_rows = [
            make_document(-1 - n, source="paused", date=start - timedelta(1 + n % 56))
            for n in range(112)
        ]
        with_old, without_old = (
            forecast.forecast_daily_postings(
                frame(spark, "stored_postings", rows), start, f"{tmp_path}/{len(rows)}"
            )
            for rows in (old_rows + recent_rows, recent_rows)
        )
        assert with_old.metrics["error"] != pytest.approx(
            without_old.metrics["error"], rel=0.05
        )

    def test_follows_weekly_seasonality_and_predicts_zero_for_dormant_source(
        self, spark, tmp_path
    ):
        start = date(2024, 5, 20)
        days = [start - timedelta(days_ago) for days_ago in range(1, 57)]
        source_dates = [
            ("steady", day) for day in days if day.weekday() < 5 for _ in range(10)
        ]
        source_dates += (
            [("dormant", date(1999, 1, 1))] * 100
            + [("small", days[0])] * 99
            + [(None, days[0])] * 100
        )
        postings = [
            make_document(n, source=source, date=day)
            for n, (source, day) in enumerate(source_dates)
        ]

        result = forecast.forecast_daily_postings(
            frame(spark, "stored_postings", postings), start, str(tmp_path)
        )

        rows = result.predictions.collect()
        assert Counter(row.source for row in rows) == {"steady": 14, "dormant": 14}
        assert all(
            abs(row.forecast - 10 * (row.source == "steady" and row.day.weekday() < 5))
            < 0.5
            for row in rows
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (learning.classify_occupations, "confidence", 1),
        (learning.estimate_pay, "estimate", 1e6),
        (learning.match_posting_pairs, "score", 1),
        (learning.forecast_daily_postings, "forecast", 900),
        (learning.mine_log_templates, "share", 1),
        (learning.repair_selectors, "proposed_agreement", 1),
        (learning.repair_site_layouts, "proposed_agreement", 1),
    ],
)
def test_outputs_are_finite_and_in_range_on_edge_case_data(
    spark, awkward_dir, query, column, highest
):
    values = [row[column] for row in collect_rows(query(spark, awkward_dir))]
    assert values
    assert all(isfinite(value) and 0 <= value <= highest for value in values)


class TestTitleFamilies:
    def test_families_are_cohesive_and_named_after_most_frequent_title(
        self, spark, data_dir
    ):
        def trigrams(title):
            return {f" {title} "[start : start + 3] for start in range(len(title))}

        postings = read_rows(data_dir, "stored_postings")
        title_counts = Counter(
            " ".join((row["title"] or "").split()).lower() for row in postings
        )
        del title_counts[""]

        rows = learning.cluster_titles(spark, data_dir).collect()

        members = defaultdict(list)
        for row in rows:
            members[row.family].append((-row.documents, row.title))
        weighted_jaccard = (
            n
            * len(trigrams(title) & trigrams(family))
            / len(trigrams(title) | trigrams(family))
            for title, family, n in rows
        )
        assert sorted((row.title, row.documents) for row in rows) == sorted(
            title_counts.items()
        )
        assert len(members) <= 100
        assert all(min(family)[1] == name for name, family in members.items())
        assert sum(weighted_jaccard) / title_counts.total() >= 0.62

    def test_saved_model_assigns_families_to_new_titles(self, spark, tmp_path):
        def make_postings(*titles):
            return frame(
                spark,
                "stored_postings",
                [make_document(n, title=title) for n, title in enumerate(titles)],
            )

        title_families.cluster_titles(
            make_postings(*["line cook"] * 4, *["line cooks"] * 3, "welder"),
            str(tmp_path),
            2,
        )
        new_titles = title_families.distinct_titles(
            make_postings("Senior  Welder", "cook", "?")
        )

        assigned = title_families.assign_families(new_titles, str(tmp_path)).collect()

        families = {row.title: row.family for row in assigned}
        assert families == {
            "senior welder": "welder",
            "cook": "line cook",
            "?": "line cook",
        }


def test_proposed_selectors_parse_changed_layout(spark):
    def render_redesigned_card(n):
        return f"""<section class="job tone-{n % 3}"><a class="save" href="/save/{n}">Save</a>
            <h2><a class="open" href="/p/{n};jsessionid=X">[promo] trade {n}</a></h2>
            <div class="facts"><p class="firm">Firm {n}</p><time>June 3, 2024</time>
            <p class="place">Town {n}<br>(QC)</p><p class="pay"> <b>Pay</b> ${n} hourly</p></div></section>"""

    values = [
        {"title": f"trade {n}", "business": f"Firm {n}", "salary": f"${n} hourly"}
        for n in range(12)
    ]
    old_cards = [
        make_card(
            href=f"/p/{n}",
            date="June 3, 2024",
            location_parts=[f"Town {n} (QC)"],
            **values[n],
        )
        for n in range(12)
    ]
    new_html = f"<nav><a href='/'>Home</a></nav><main>{''.join(map(render_redesigned_card, range(20)))}</main>"
    new_page = make_page(2, html=new_html, captured_at=time_at(days=20))
    changed_site = [
        make_page(1, *old_cards),
        new_page,
        make_page(3, html=new_html, captured_at=time_at(days=25)),
        make_page(4, html=None),
    ]
    unchanged_site = [
        make_page(10 + day, *old_cards, site_id=2, captured_at=time_at(days=day))
        for day in range(3)
    ]
    pages = frame(spark, "result_pages", changed_site + unchanged_site)
    profiles = frame(spark, "site_profiles", [PROFILE, PROFILE | {"site_id": 2}])
    postings = frame(
        spark,
        "stored_postings",
        [make_document(n, location=f"Town {n} (QC)", **values[n]) for n in range(12)],
    )

    proposals = selectors.propose_selectors(pages, profiles, postings).collect()

    proposal_counts = Counter(
        (row.site_id, row.replace, row.since, row.evidence) for row in proposals
    )
    assert proposal_counts == {
        (1, True, time_at(days=20).date(), 24): 7,
        (2, False, time_at().date(), 36): 7,
    }
    fields = {
        row.field: [row.take, row.proposed_selector]
        for row in proposals
        if row.site_id == 1
    }
    fields["href"].append("href")
    layout = Layout.from_json(
        json.dumps({"container": fields.pop("container")[1], "fields": fields})
    )
    recovered_cards = accepted_cards(
        validate_pages(frame(spark, "result_pages", [new_page]), profiles, layout)
    )
    assert sorted(
        recovered_cards.select("title", "business", "location", "salary").collect()
    ) == sorted(
        (f"trade {n}", f"Firm {n}", f"Town {n} (QC)", f"${n} hourly") for n in range(20)
    )


def test_applying_proposed_layouts_recovers_postings(spark, sample_dir):
    tables = "layout_pages", "site_layouts", "site_profiles"
    pages, layouts, profiles = (load(spark, sample_dir, name) for name in tables)
    latest_layouts = {
        row["site_id"]: row for row in collect_rows(layouts.orderBy("valid_from"))
    }
    proposals = collect_rows(
        learning.repair_site_layouts(spark, sample_dir).filter(
            "replace AND current_agreement < 0.2"
        )
    )
    repaired_layouts = {}
    for row in proposals:
        new_layout = latest_layouts[row["site_id"]] | {
            "layout_id": 99,
            "valid_from": datetime.combine(row["since"], time(), UTC),
        }
        repaired_layouts.setdefault(row["site_id"], new_layout)[
            SELECTOR_COLUMNS[row["field"]]
        ] = row["proposed_selector"]

    count_before, count_after = (
        accepted_cards(
            validate_cards(extract_site_cards(pages, layouts_df), profiles)
        ).count()
        for layouts_df in (
            layouts,
            layouts.union(
                frame(spark, "site_layouts", list(repaired_layouts.values()))
            ),
        )
    )
    assert 0 < len(repaired_layouts) < len(latest_layouts)
    assert count_after > 1.2 * count_before


def test_log_templates_mask_variables_and_keep_new_failure_separate(spark):
    # Synthetic log messages, one of them deliberately truncated.
    names = ["ash", "birch tree", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel"]
    messages = [f"Fetched https://a.example/p/{n} in {n}.5 ms" for n in range(40)]
    messages += [f"Employer not known: {name}" for name in names * 3]
    messages += ["Crawl closed normally"] * 20 + [
        "Crawl closed norm",
        "Certificate has expired",
    ]
    lines = [
        {
            "crawl_id": 1,
            "line_no": n,
            "line": f"{time_at(minutes=n):%Y-%m-%d %H:%M:%S} [app] INFO: {message}",
        }
        for n, message in enumerate(messages)
    ]

    templates = collect_rows(
        log_templates.mine_templates(parse_log(frame(spark, "crawl_log", lines * 2)))
    )

    assert {row["template"]: (row["lines"], row["cut_off"]) for row in templates} == {
        "Fetched <url> in <number> ms": (40, 0),
        "Employer not known: <*>": (24, 0),
        "Crawl closed normally": (21, 1),
        "Certificate has expired": (1, 0),
    }
    assert (
        max(templates, key=lambda row: row["first_seen"])["template"]
        == "Certificate has expired"
    )
    assert sum(row["share"] for row in templates) == pytest.approx(1)
