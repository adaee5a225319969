SELECT if(dashboard = 'overall', 'total', dashboard) AS grain, cell[1]::INT AS year, cell[2]::INT AS quarter,
    cell[3]::INT AS month, * EXCLUDE (dashboard, cell)
FROM dashboard_cells WHERE dashboard IN ('overall', 'year', 'quarter', 'month')
