from pitchside.plans import matches, standings

FACT = (
    "source_file string, line_no int, id_match string, id_date int, id_home_team int, id_away_team int, "
    "id_competition int, season_id int, id_stadium int, stage string, status string, result_home int, "
    "result_away int, regulation_time string, penalties string, venue string"
)


def fact(spark, rows):
    full = [("f", i, f"m{i}", 1, h, a, 1, s, None, None, None, rh, ra, None, None, None) for i, (s, h, a, rh, ra) in enumerate(rows)]
    return spark.createDataFrame(full, FACT)


def by_team(df):
    return {(r.season_id, r.id_team): r.asDict() for r in df.collect()}


def test_unplayed_match_counts_without_outcome(spark):
    t = by_team(standings.team_season_table(fact(spark, [(1, 10, 20, None, None)])))
    for team in (10, 20):
        r = t[(1, team)]
        assert (r["matches_total"], r["wins"], r["draws"], r["losses"], r["points"], r["goals_for"]) == (1, 0, 0, 0, 0, 0)


def test_sentinel_mode_counts_unplayed_as_draw(spark):
    sent = matches.sentinel_fact(fact(spark, [(1, 10, 20, None, None)]))
    t = by_team(standings.team_season_table(sent, invalid_key=-1))
    r = t[(1, 10)]
    assert (r["draws"], r["points"], r["goals_for"], r["goals_against"]) == (1, 1, -1, -1)


def test_missing_team_drops_only_that_side(spark):
    t = by_team(standings.team_season_table(matches.sentinel_fact(fact(spark, [(1, 10, None, 2, 1)])), invalid_key=-1))
    assert list(t) == [(1, 10)] and t[(1, 10)]["wins_home"] == 1


def test_view_zero_fills_and_agrees_with_table(spark):
    rows = [(1, 10, 20, 2, 1), (1, 30, 10, 0, 0), (1, 20, 30, None, 1), (2, 10, 20, 9, 8), (None, 10, 20, 1, 0)]
    f = fact(spark, rows)
    view = standings.team_season_view(f)
    only_away = [r for r in view.collect() if r.season_id == 2 and r.id_team == 20][0]
    assert only_away.matches_home == 0 and only_away.losses_away == 1
    assert str(by_team(view)[(2, 10)]["goals_per_match"]) == "9.00"
    assert standings.standings_agreement(standings.team_season_table(f), view).count() == 0


def test_totals_balance_when_all_keys_resolve(spark):
    rows = [(1, a, b, (a * b) % 4, (a + b) % 3) for a in range(1, 6) for b in range(1, 6) if a != b]
    t = standings.team_season_table(fact(spark, rows)).collect()
    assert sum(r.wins for r in t) == sum(r.losses for r in t)
    assert sum(r.goals_for for r in t) == sum(r.goals_against for r in t)
    assert sum(r.matches_total for r in t) == 2 * len(rows)
