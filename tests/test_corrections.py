import copy

from rinklab.plans import jobs
from rinklab.plans.games import game_features
from rinklab.sources.corrections import apply_game_corrections
from tests.conftest import WORKED_PLAYS, game_files_frame, worked_document


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_corrected_games_are_replaced_whole(spark, tmp_path):
    # Made-up corrections: a shot that was no shot, and a game whose shots are all withdrawn.
    changed = copy.deepcopy(WORKED_PLAYS)
    changed[2]["typeDescKey"] = "missed-shot"
    games = {g: worked_document(game_id=g) for g in (2020020001, 2020020002, 2021020003)}
    first = [(f"raw/game_{g}.json", "2024-01-01 00:00:00", d) for g, d in games.items()]
    later = [
        ("raw/b/game_1.json", "2024-02-01 00:00:00", worked_document(changed, 2020020001)),
        ("raw/a/game_1.json", "2024-03-01 00:00:00", '{"id": 2020020001, "plays": ['),
        ("raw/b/game_2.json", "2024-02-01 00:00:00", worked_document([WORKED_PLAYS[1]], 2020020002)),
        ("raw/b/game_3.json", "2024-02-01 00:00:00", games[2021020003]),
        ("raw/b/game_4.json", "2024-02-01 00:00:00", worked_document(game_id=2021020004)),
    ]
    folder = str(tmp_path / "tables")
    game_files_frame(spark, first).write.parquet(f"{folder}/game_files.parquet")
    want = rows(game_features(game_files_frame(spark, [later[0], first[2]])))
    for name, runs in {"once": [first + later], "again": [later, first + later], "apart": [later[:1], later[1:3], later[3:]]}.items():
        warehouse = str(tmp_path / name)
        before = rows(jobs.build_shot_features(spark, folder, warehouse))
        assert rows(apply_game_corrections(game_files_frame(spark, first), warehouse)) == before
        for files in runs:
            table = apply_game_corrections(game_files_frame(spark, files), warehouse)
        assert rows(table) == want != before
