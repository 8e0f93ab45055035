"""Column names and constants for the client extracts and the tables derived from them."""

# Numeric extract columns used as model features, in feature table order.
FEATURES = tuple("""
    nro_producto_6m prom_uso_tc_rccsf3m ctd_sms_received max_usotcribksf06m ctd_camptot06m
    dsv_svppallsf06m prm_svprmecs06m ctd_app_productos_m1 ctd_campecsm01 lin_tcrrstsf03m mnt_ptm
    dif_no_gestionado_4meses max_campecs06m beta_pctusotcr12m rat_disefepnm01 flg_saltotppe12m
    prom_sow_lintcribksf3m openhtml_1m nprod_1m nro_transfer_6m max_usotcrrstsf03m
    prm_cnt_fee_amt_u7d pas_avg6m_max12m beta_saltotppe12m seg_un ant_ultprdallsf avg_sald_pas_3m
    pas_1m_avg3m num_incrsaldispefe06m cnl_age_p4m_p12m cnl_atm_p4m_p12m cre_lin_tc_rccibk_m07
    prm_svprmlibdis06m ingreso_neto max_nact_12m cre_sldtotfinprm03 dif_contacto_efectivo_10meses
    act_1m_avg3m monto_consumos_ecommerce_tc ctd_camptotm01 prop_atm_4m prom_pct_saldopprcc6m
    apppag_1m nro_configuracion_6m act_avg6m_max12m sldvig_tcrsrcf prom_score_acepta_12meses
    telefonos_6meses pas_1m_avg6m ctd_camptototrcnl06m prm_saltotrdpj03m bpitrx_1m
    prm_lintcribksf03m ctd_entrdm01 avg_openhtml_6m tea pct_usotcrm01 senthtml_1m
    """.split())

# Fill value for missing or non-numeric features.
MISSING_SENTINEL = -9999999.0

# Columns required for delivery but not used by the model: month, client document, client code,
# campaign recency group, contact probability and offered amount.
POST_COLUMNS = (
    "partition",
    "key_value",
    "codunicocli",
    "grp_campecs06m",
    "prob_value_contact",
    "monto",
)

# The client's main lender column, the two categories it is mapped to and its missing-value placeholder.
LENDER = "ent_1erlntcrallsfm01"
OWN_LENDER = "INTERBANK"
OTHER_LENDER = "OTRO"
MISSING_LENDER = "SV"
LENDER_FLAGS = (f"{LENDER}_interbank", f"{LENDER}_otro")

TARGET = "target"
MODEL_COLUMNS = (*FEATURES, *LENDER_FLAGS)
EXTRACT_COLUMNS = (*POST_COLUMNS, TARGET, LENDER, *FEATURES)

# Identifier and label columns of a cleaned feature file; never used as model inputs.
ID_COLUMNS = ("key_value", "partition", "p_codmes", TARGET)

# Key columns added when cleaned feature files are stored as a table.
BATCH_KEYS = ("row_id", "batch_name")

# The value score and execution group columns of a TLV table.
TLV = "puntuacion_tlv"
GROUP = "grupo_ejec_tlv"
