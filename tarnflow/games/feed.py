"""Game catalog feed definitions used by the generic jobs."""

from dataclasses import replace

from tarnflow.feed import Feed
from tarnflow.games.files import files_to_messages
from tarnflow.games.messages import GAME_FIELDS, enrich_games
from tarnflow.games.rollups import BY_GENRE, BY_YEAR, listing_subtotals

GAMES = Feed(
    name="games",
    table="games",
    partition="release_year",
    fields=GAME_FIELDS,
    to_messages=files_to_messages,
    transform=enrich_games,
    subtotals=listing_subtotals,
    rollups=(BY_YEAR, BY_GENRE),
)

# Partners assign their own record IDs, so their games are written to a separate raw table.
PARTNER = replace(GAMES, name="partner", table="partner_games", rollups=())
