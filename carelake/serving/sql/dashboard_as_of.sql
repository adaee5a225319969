SELECT try_cast(cell[1] AS DATE) AS as_of, cell[2] AS age_group, * EXCLUDE (dashboard, cell)
FROM compared_cells WHERE dashboard = 'as of'
