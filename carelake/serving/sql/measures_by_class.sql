SELECT cell[1]::INT AS year, cell[2] AS encounter_class, * EXCLUDE (dashboard, cell)
FROM dashboard_cells WHERE dashboard = 'class'
