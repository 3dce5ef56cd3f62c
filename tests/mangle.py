"""Generate a deliberately corrupted copy of the sample extracts as synthetic test data.

Only the warehouse's guarantees are preserved: row IDs, start dates and load timestamps are never
null, and rows with the same ID are exact duplicates.
"""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sojourn.sources.schemas import SCHEMAS

_ROW_ID_COLUMNS = {
    "id_situ_penit",
    "id_situ_penale",
    "id_mouvement",
    "id_permission",
    "id_ugc_histo",
    "id_structure",
    "id_categ_admin",
}
_NON_NULL_COLUMNS = {
    "dt_debut_situ_penit",
    "dt_debut_situ_penale",
    "dt_modification",
    "date_debut",
    "id_ugc",
    "nom_fichier",
}
_CORRUPTION_RATE = 0.04


def _corrupt_value(
    value: object, column_values: list, nullable: bool, rng: random.Random
) -> object:
    variants = [rng.choice(column_values)] * 2 + [None] * nullable
    if isinstance(value, str):
        variants += [
            rng.choice(["", "NA", "(ND)", f"{value}\n", f" {value}", value.lower()])
        ]
    if isinstance(value, date):
        variants += [value.replace(day=1), value.replace(month=1, day=31)]
    return rng.choice(variants)


def write_corrupted_extracts(
    source_dir: str,
    target_dir: Path,
    hot_keys: dict[tuple[str, str], object],
    seed: int,
) -> None:
    """Copy the extracts, injecting corrupted values, duplicate rows and hot keys.

    Args:
        source_dir: Directory containing the valid extracts.
        target_dir: Existing directory to write to.
        hot_keys: Mapping from (extract, column) to a value assigned to about a third of the rows.
        seed: Random seed that determines which values are corrupted.
    """
    rng = random.Random(seed)
    for name in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        # Deduplicate now and add duplicates after corruption, so that they remain identical.
        deduped_table = source_table.group_by(
            source_table.column_names, use_threads=False
        ).aggregate([])
        columns = deduped_table.to_pydict()
        for column, values in columns.items():
            is_facility_key = (name, column) == ("facility_history", "cd_etablissement")
            nullable = column not in _NON_NULL_COLUMNS and not is_facility_key
            for i, value in enumerate(values):
                if (name, column) in hot_keys and rng.random() < 1 / 3:
                    values[i] = hot_keys[name, column]
                elif column not in _ROW_ID_COLUMNS and rng.random() < _CORRUPTION_RATE:
                    values[i] = _corrupt_value(value, values, nullable, rng)
        indices = list(range(deduped_table.num_rows))
        if name not in ("structures", "category_parameters"):
            indices += rng.sample(indices, len(indices) // 10) + indices[:1] * (
                len(indices) // 3
            )
        rng.shuffle(indices)
        corrupted_table = pa.Table.from_pydict(columns, deduped_table.schema).take(
            indices
        )
        pq.write_table(corrupted_table, target_dir / f"{name}.parquet")
