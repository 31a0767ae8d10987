SELECT ano, sigla_uf, rede, serie FROM typed_state_results
