count(*) FILTER (evolucao = 'Óbito')
