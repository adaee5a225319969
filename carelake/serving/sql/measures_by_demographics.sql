SELECT cell[1] AS state, cell[2] AS age_group, cell[3] AS gender, cell[4] AS race, * EXCLUDE (dashboard, cell)
FROM dashboard_cells WHERE dashboard = 'demographics'
