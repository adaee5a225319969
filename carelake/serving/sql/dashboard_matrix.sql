SELECT cell[1] AS grain, try_cast(cell[2] AS INT) AS year, cell[3] AS encounter_class, cell[4]::INT AS month,
    * EXCLUDE (dashboard, cell, known_patients)
FROM compared_cells WHERE dashboard = 'matrix'
