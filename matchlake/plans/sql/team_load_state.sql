SELECT * FROM {{load_states}}
